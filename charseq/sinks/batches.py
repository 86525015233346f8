"""Tables fed batch by batch, each batch one Parquet folder that is written once.

What the table holds now is an aggregation over its batches when it is read, so a batch costs its own
size and nothing is rewritten.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charseq.sinks.text import path_exists
from charseq.sources.files import hadoop_fs, move_new


class BatchTable:
    """Rows with the columns of ``schema``, and ``batch``, the name or number of the batch they came with."""

    def __init__(self, spark: SparkSession, root: str, schema: str, batch_type: str = "bigint"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.batch_type = batch_type
        self.schema = f"{schema}, batch {batch_type}"

    def _folder(self, batch: str | int) -> str:
        return f"{self.root}/{hashlib.sha256(str(batch).encode()).hexdigest()}"

    def has(self, batch: str | int) -> bool:
        return path_exists(self.spark, self._folder(batch))

    def append(self, rows: DataFrame, batch: str | int) -> bool:
        """Add a batch; False, and no change, if the table has it already.

        The folder gets its name once it is complete. What a stopped writer leaves is never read.
        """
        if self.has(batch):
            return False
        staging = f"{self.root}/_{uuid.uuid4().hex}"
        rows.withColumn("batch", F.lit(batch).cast(self.batch_type)).write.parquet(staging)
        move_new(self.spark, staging, self._folder(batch))
        return True

    def read(self) -> DataFrame:
        fs, root = hadoop_fs(self.spark, self.root)
        fs.mkdirs(root)
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", "true").parquet(self.root)

    def newest(self, keys: Sequence[str]) -> DataFrame:
        """The row of each key from the last batch that has one; a batch holds a key once."""
        rows = self.read()
        values = [c for c in rows.columns if c not in (*keys, "batch")]
        last = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
        return last.select(*keys, *(F.col("_v")[c].alias(c) for c in values))
