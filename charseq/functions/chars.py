"""Characters of text: code points by default, or UTF-16 code units as the classic job counted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CODEPOINT = "codepoint"
UTF16 = "utf16"

# A character above U+FFFF is two UTF-16 code units; the classic job stored each lone
# surrogate as '?', so under the UTF-16 rule such a character reads as two question marks.
SUPPLEMENTARY = r"[\x{10000}-\x{10FFFF}]"


def as_unit_text(text: Column, unit: str = CODEPOINT) -> Column:
    """The text whose code points are the characters under ``unit``."""
    if unit == CODEPOINT:
        return text
    if unit == UTF16:
        return F.regexp_replace(text, SUPPLEMENTARY, "??")
    raise ValueError(f"unknown character unit {unit!r}")


def chars_array(text: Column, unit: str = CODEPOINT) -> Column:
    """The characters of a text as an array; empty for an empty or null text."""
    t = as_unit_text(text, unit)
    return F.when(F.coalesce(t, F.lit("")) == F.lit(""), F.array().cast("array<string>")) \
        .otherwise(F.split(t, "", -1))


def explode_chars(df: DataFrame, col: str, unit: str = CODEPOINT, keep: list[str] | None = None,
                  idx_name: str | None = "idx", ch_name: str = "ch") -> DataFrame:
    """One row per character of ``col``, white space included and none for an empty text.

    With ``idx_name`` the 1-based character position is kept too.
    """
    keep = keep if keep is not None else [c for c in df.columns if c != col]
    arr = chars_array(F.col(col), unit)
    if idx_name:
        out = df.select(*keep, F.posexplode(arr).alias(idx_name, ch_name))
        return out.withColumn(idx_name, F.col(idx_name).cast("long") + 1)
    return df.select(*keep, F.explode(arr).alias(ch_name))
