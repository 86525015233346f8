"""Joins against small side tables (listings, subdirectory sets), broadcast only when measured.

A side table is broadcast only after measuring it: under ``max_bytes`` it is shipped to every
task and the large side is never shuffled; above it the join is left to the planner and adaptive
execution (a shuffle join, with skew splitting). Only the small side's own columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BYTES = 64 << 20
ROW_BYTES = 16
"""What a row weighs besides its values."""


def checked_broadcast(small: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """``small`` marked for broadcast if its values take at most ``max_bytes`` as text, else unchanged."""
    if small.isStreaming:
        return small
    row = F.octet_length(F.to_json(F.struct("*"))) + ROW_BYTES
    # One row more than could fit is enough to see that the table is too large.
    size = small.limit(max_bytes // ROW_BYTES + 1).agg(F.sum(row)).first()[0] or 0
    return F.broadcast(small) if size <= max_bytes else small
