"""Text forms of SequenceFile values, as Hadoop's ``Writable.toString`` prints them.

* Long and Int: decimal. Boolean: ``true`` / ``false``. Text: as is. Null: ``(null)``.
* Bytes: lower-case two-digit hex pairs separated by spaces (``01 ff``); empty bytes give ``''``.
* Float and Double: the shortest decimal that reads back to the same value, laid out like
  Java's ``Double.toString``: plain from 1e-3 up to 1e7 (``0.1``, ``100.0``), otherwise
  ``d.dddE<exp>`` (``1.0E7``, ``1.0E-5``), with ``-0.0``, ``NaN``, ``Infinity``.

Spark's own cast to string runs on the JVM's ``Double.toString``, which before Java 19 is not
always the shortest form for numbers with the most digits. Only those go through a small helper
that maps the JVM's exact text to the shortest one; all others keep Spark's text.
"""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOAT_TAG = "F"
DOUBLE_TAG = "D"


def java_decimal_layout(shortest: str) -> str:
    """Lay out a finite non-zero shortest decimal string the way Java prints doubles."""
    sign, digits, exp = Decimal(shortest).as_tuple()
    ds = "".join(map(str, digits))
    stripped = ds.rstrip("0")
    exp += len(ds) - len(stripped)
    ds = stripped
    e = len(ds) + exp - 1
    if -3 <= e < 7:
        if e >= 0:
            whole = ds[:e + 1].ljust(e + 1, "0")
            frac = ds[e + 1:] or "0"
        else:
            whole, frac = "0", "0" * (-e - 1) + ds
        out = f"{whole}.{frac}"
    else:
        out = f"{ds[0]}.{ds[1:] or '0'}E{e}"
    return ("-" if sign else "") + out


def java_number_text(x: float, single: bool = False) -> str:
    """The Java text of a double (or, with ``single``, of a float) value."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    shortest = str(np.float32(x)) if single else repr(float(x))
    if len(Decimal(shortest).normalize().as_tuple().digits) == 1:
        # With one significant digit, Java also weighs two-digit decimals and takes the one
        # closest to the exact binary value (so the smallest double prints as 4.9E-324).
        exact = Decimal(float(x))
        two = Decimal(f"{exact:.1e}")
        back = float(np.float32(str(two))) if single else float(two)
        if back == x and abs(two - exact) < abs(Decimal(shortest) - exact):
            shortest = str(two)
    return java_decimal_layout(shortest)


def _tagged_text(tagged: str) -> str:
    tag, jvm_text = tagged[0], tagged[1:]
    if tag == FLOAT_TAG:
        return java_number_text(float(np.float32(jvm_text)), single=True)
    return java_number_text(float(jvm_text))


@F.pandas_udf(T.ArrayType(T.StringType()))
def shortest_number_texts(tagged: pd.Series) -> pd.Series:
    """For arrays of tagged JVM texts (``F`` or ``D`` + cast to string), the shortest texts."""
    return tagged.map(lambda arr: None if arr is None else [_tagged_text(t) for t in arr])


def hex_pairs(b: Column) -> Column:
    """Bytes as lower-case hex pairs separated by single spaces."""
    return F.lower(F.regexp_replace(F.hex(b), r"(..)(?!$)", "$1 "))


def number_key(e: Column) -> Column:
    """The lookup key of a float or double entry in a record's number-text map."""
    return (F.when(e["value_class"] == "FloatWritable",
                   F.concat(F.lit(FLOAT_TAG), e["float_value"].cast("string")))
            .when(e["value_class"] == "DoubleWritable",
                  F.concat(F.lit(DOUBLE_TAG), e["double_value"].cast("string"))))


def is_long_number(key: Column) -> Column:
    """Whether the text behind a :func:`number_key` may have more digits than the shortest form needs:
    over 6 for floats and over 15 for doubles, with their point."""
    return F.length(key) > F.when(key.startswith(FLOAT_TAG), 8).otherwise(17)


def leaf_text(e: Column, number_texts: Column) -> Column:
    """The text form of a non-map entry value; null for a map or an unknown class."""
    cls = e["value_class"]
    return (F.when(cls == "LongWritable", e["long_value"].cast("string"))
            .when(cls == "IntWritable", e["int_value"].cast("string"))
            .when(cls.isin("FloatWritable", "DoubleWritable"), F.coalesce(F.try_element_at(number_texts, number_key(e)),
                                                                  F.substr(number_key(e), F.lit(2))))
            .when(cls == "BooleanWritable", e["bool_value"].cast("string"))
            .when(cls == "Text", e["text_value"])
            .when(cls == "BytesWritable", hex_pairs(e["bytes_value"]))
            .when(cls == "NullWritable", F.lit("(null)")))
