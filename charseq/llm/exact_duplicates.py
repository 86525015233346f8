"""Exact duplicates of documents, found through an extendible-hash index on shared files.

The index maps the 64-bit hash of a text to the copies of that text. Its parts:

* **entries**: one small row for each document (hash, digest, bytes), written once;
* **directory**: the leading bits of a hash name a bucket. It starts with one bucket and
  doubles while any bucket holds more than ``bucket_bytes`` of different texts, so that only
  overfull buckets are split. It has at most ``2 ** MAX_DEPTH`` slots, whatever the input;
* **owners**: one task owns a bucket, and so a range of hashes, and gets all its texts. It chains texts
  that share a hash and compares them byte by byte. A bucket that is still too heavy, as copies of
  one text make it, has several owners; what they find is merged by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from charseq.session import materialize

MAX_DEPTH = 12
"""Most leading bits of a hash that the directory tells apart (4096 slots)."""

BUCKET_BYTES = 4 << 20
"""Text that a bucket holds. A task takes several buckets where they are small."""


def normalized_text(text: Column) -> Column:
    """``text`` with each run of ASCII white space replaced by one space; null becomes empty.

    Single spaces, by far the most frequent runs, are left alone instead of being replaced.
    """
    return F.coalesce(F.regexp_replace(text, r"[\x09-\x0D][\x09-\x0D ]*| [\x09-\x0D ]+", " "), F.lit(""))


def bucket_directory(entries: DataFrame, bucket_bytes: int) -> DataFrame:
    """Directory slots (``slot``, ``bucket``, ``owners``) for index entries (``hash``, ``n_bytes``).

    A bucket of depth d owns the hashes that agree in their first d bits. Each slot takes the
    smallest depth at which its bucket isn't overfull, which is what doubling the directory and
    splitting one overfull bucket after another leads to. Copies count once for that, but each
    counts for the number of owners, which share a slot's bytes.
    """
    texts = entries.groupBy("hash").agg(F.max("n_bytes").alias("n_bytes"), F.sum("n_bytes").alias("all_bytes"))
    sizes = texts.groupBy(F.shiftrightunsigned("hash", 64 - MAX_DEPTH).cast("int").alias("slot")).agg(
        F.sum("n_bytes").alias("n_bytes"), F.sum("all_bytes").alias("all_bytes"))
    bucket = lambda depth: F.shiftleft(F.shiftright("slot", MAX_DEPTH - depth), MAX_DEPTH - depth)
    # Windows over at most 4096 rows.
    filled = sizes.select("slot", "all_bytes", *(
        F.sum("n_bytes").over(Window.partitionBy(bucket(d))).alias(f"size_{d}") for d in range(MAX_DEPTH)))
    depth = F.coalesce(*(F.when(F.col(f"size_{d}") <= bucket_bytes, d) for d in range(MAX_DEPTH)), F.lit(MAX_DEPTH))
    return filled.select(
        "slot", depth.alias("depth"), F.greatest(F.lit(1), F.ceil(F.col("all_bytes") / bucket_bytes)).cast("int").alias("owners")
    ).select("slot", F.expr(f"slot - slot % cast(shiftleft(1, {MAX_DEPTH} - depth) as int)").alias("bucket"), "owners")


def owned_texts(texts: DataFrame, directory: DataFrame) -> DataFrame:
    """``texts`` (``id``, ``hash``, ``text``) with ``bucket`` and ``owner``, all of one owner in one task."""
    slot = F.shiftrightunsigned("hash", 64 - MAX_DEPTH).cast("int")
    owner = F.pmod(F.xxhash64("id"), "owners").cast("int")
    return texts.withColumn("slot", slot).join(F.broadcast(directory), "slot").select(
        "id", "hash", "text", "bucket", owner.alias("owner")).repartition("bucket", "owner")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row for each row of ``docs``: which document of its group of equal texts stays.

    Texts are equal when they are identical after replacing each run of ASCII white space by
    one space. The smallest id of a group stays.

    Returns ``id_col``, ``keep_id``, ``group_size`` (rows with that text), ``kept`` and
    ``text_sha256`` (of the normalised text in UTF-8). Other columns of ``docs`` aren't read.

    Null and empty texts are equal to each other. A null id comes after every other id and
    never stays beside one. Rows that repeat the id that stays are all marked as kept.
    An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), normalized_text(F.col(text_col)).alias("text")).withColumn(
        "hash", F.xxhash64("text"))
    entries = materialize(texts.select(
        "id", "hash", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("n_bytes")),
        "index_entries")
    directory = spark.createDataFrame(  # at most 2 ** MAX_DEPTH rows
        bucket_directory(entries, bucket_bytes).collect(), "slot int, bucket int, owners int")

    chains = owned_texts(texts, directory).groupBy("bucket", "owner", "hash", "text").agg(
        F.min("id").alias("keep_id"), F.count("*").alias("copies"))
    # Nearly all texts occur once; only the others need a look-up.
    repeated = materialize(
        chains.select("hash", F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "copies").groupBy("hash", "digest").agg(
            F.min("keep_id").alias("keep_id"), F.sum("copies").alias("copies")).where("copies > 1"), "index_chains")

    found = entries.join(repeated, ["hash", "digest"], "left")
    single = F.col("copies").isNull()
    keep_id = F.when(single, F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_col), keep_id.alias("keep_id"), F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
