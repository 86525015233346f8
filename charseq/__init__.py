"""charseq: batch and streaming analytics on text files and Hadoop key/value records, on Spark.

The library computes the alphabet and character frequencies of text corpora, offers keyed
operators (distinct, count, ordered groups, secondary sort), and reads, renders and exports
schemaless map records from SequenceFile exports as JSON Lines or tab-separated dumps.
Every function takes and returns DataFrames, so Catalyst plans the whole job.
"""

__all__ = ["session"]
