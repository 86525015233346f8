"""Writing map records as real SequenceFiles (Text keys, MapWritable values).

Records are encoded to Writable bytes inside the tasks and handed to Hadoop's
``SequenceFileAsBinaryOutputFormat``, which writes the header (with the real key and value
classes), sync markers and the chosen compression. Each output part holds the records of one
source file in position order, so a file's records stay one file, as the exporter wrote them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from charseq.functions.writables import encode_map, encode_text

BINARY_OUTPUT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileAsBinaryOutputFormat"
BYTES = "org.apache.hadoop.io.BytesWritable"
CODECS = {"DefaultCodec": "org.apache.hadoop.io.compress.DefaultCodec",
          "GzipCodec": "org.apache.hadoop.io.compress.GzipCodec"}


def encoded_map_records(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep``, and ``key`` and ``value`` as the Writable bytes of each record's ``key`` and ``fields``."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, values = [], []
            # Through pandas, nested maps become Python objects about ten times faster than by to_pylist.
            maps = batch.column(len(keep) + 1).to_pandas(integer_object_nulls=True)
            for name, entries in zip(batch.column(len(keep)).to_pylist(), maps, strict=True):
                key, value = bytearray(), bytearray()
                encode_text(key, name)
                encode_map(value, entries)
                keys.append(bytes(key))
                values.append(bytes(value))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(keep)], pa.array(keys, pa.binary()), pa.array(values, pa.binary())],
                [*keep, "key", "value"])

    rows = records.select(*keep, "key", "fields")
    schema = T.StructType([*(rows.schema[c] for c in keep), T.StructField("key", T.BinaryType()),
                           T.StructField("value", T.BinaryType())])
    return rows.mapInArrow(encode, schema)


def stored_compression(compression: str | None) -> str:
    """How files of a compression kind are written: Hadoop's binary output format cannot compress single
    values, so ``RECORD`` files get block compression and the same codec; readers handle both alike."""
    return "BLOCK" if compression == "RECORD" else compression or "NONE"


def write_map_records(records: DataFrame, out: str, file_index: str, n_files: int,
                      compression: str = "NONE", codec: str | None = None) -> str:
    """Write ``records`` (``key``, ``fields``, ``pos`` and an integer ``file_index`` column in
    ``0..n_files-1``) to ``out`` as ``part-r-<index>`` SequenceFiles, one per index, each in
    ``pos`` order. ``compression`` is ``NONE``, ``RECORD`` or ``BLOCK`` (see :func:`stored_compression`).
    """
    return write_encoded_records(encoded_map_records(records, [file_index, "pos"]), out, file_index, n_files,
                                 compression, codec)


def write_encoded_records(encoded: DataFrame, out: str, file_index: str, n_files: int,
                          compression: str = "NONE", codec: str | None = None) -> str:
    """:func:`write_map_records` for records from :func:`encoded_map_records`."""
    compression = stored_compression(compression)
    conf = {
        "mapreduce.output.seqbinaryoutputformat.key.class": "org.apache.hadoop.io.Text",
        "mapreduce.output.seqbinaryoutputformat.value.class": "org.apache.hadoop.io.MapWritable",
    }
    if compression != "NONE":
        conf.update({
            "mapreduce.output.fileoutputformat.compress": "true",
            "mapreduce.output.fileoutputformat.compress.type": compression,
            "mapreduce.output.fileoutputformat.compress.codec": CODECS[codec or "DefaultCodec"],
        })
    files = encoded.repartitionById(n_files, F.col(file_index)).sortWithinPartitions("pos").select("key", "value")
    pairs = files.rdd.map(lambda r: (bytes(r[0]), bytes(r[1])))
    pairs.saveAsNewAPIHadoopFile(out, BINARY_OUTPUT, keyClass=BYTES, valueClass=BYTES, conf=conf)
    return out
