"""Character aggregates over lines of text: alphabets and frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charseq.functions.chars import CODEPOINT, explode_chars


def char_frequency(lines: DataFrame, line_col: str = "line", by: Sequence[str] = (),
                   unit: str = CODEPOINT) -> DataFrame:
    """Occurrences of each character (per ``by`` group) as a 64-bit count ``n``.

    The exploded characters are counted map-side first, so the shuffle carries one row per
    distinct character per task, and a very common character (the space) never concentrates.
    """
    chars = explode_chars(lines.select(*by, line_col), line_col, unit, keep=list(by), idx_name=None)
    return chars.groupBy(*by, "ch").agg(F.count(F.lit(1)).alias("n"))


def distinct_chars(lines: DataFrame, line_col: str = "line", by: Sequence[str] = (),
                   unit: str = CODEPOINT) -> DataFrame:
    """The distinct characters (per ``by`` group), combined map-side before the shuffle."""
    chars = explode_chars(lines.select(*by, line_col), line_col, unit, keep=list(by), idx_name=None)
    return chars.select(*by, "ch").distinct()
