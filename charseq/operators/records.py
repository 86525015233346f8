"""Operators on map records: a text key and a schemaless map of typed entries, nested.

A record's ``fields`` is an array of entries in stored order. Each entry has ``name`` (its
text), ``name_class``, ``value_class``, one typed slot per class (``long_value``,
``int_value``, ``float_value``, ``double_value``, ``bool_value``, ``text_value``,
``bytes_value``) and, for a nested map, ``entries`` of the same shape one level down.

Everything is a native column expression built level by level from the schema, so a record
is rendered inside one task without any shuffle. Two renderings of nested maps exist:

* ``JAVA``: what ``MapWritable.toString`` prints, ``{a=1, b={c=d}}``, names sorted;
* ``DUMP``: the dump tool's flat form, ``a:1,b:c:d``, names sorted, no brackets or escaping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from charseq.functions.text_forms import hex_pairs, is_long_number, leaf_text, number_key, shortest_number_texts

JAVA = "java"
DUMP = "dump"
NUMS = "_nums"

# The value classes the record readers understand.
KNOWN_CLASSES = ("Text", "LongWritable", "IntWritable", "FloatWritable", "DoubleWritable",
                 "BooleanWritable", "BytesWritable", "NullWritable", "MapWritable")


def _entry_struct(depth: int) -> T.StructType:
    fields = [T.StructField("name", T.StringType()), T.StructField("name_class", T.StringType()),
              T.StructField("value_class", T.StringType()), T.StructField("long_value", T.LongType()),
              T.StructField("int_value", T.IntegerType()), T.StructField("float_value", T.FloatType()),
              T.StructField("double_value", T.DoubleType()), T.StructField("bool_value", T.BooleanType()),
              T.StructField("text_value", T.StringType()), T.StructField("bytes_value", T.BinaryType())]
    if depth > 1:
        fields.append(T.StructField("entries", T.ArrayType(_entry_struct(depth - 1))))
    return T.StructType(fields)


def fields_type(depth: int = 3) -> T.ArrayType:
    """The type of a record's ``fields`` for maps nested up to ``depth`` levels."""
    return T.ArrayType(_entry_struct(depth))


def element_type(df: DataFrame, col: str = "fields") -> T.StructType:
    return df.schema[col].dataType.elementType


def sub_type(elem: T.StructType) -> T.ArrayType | None:
    """The array type of nested entries, or None at the deepest level."""
    return elem["entries"].dataType if "entries" in elem.fieldNames() else None


def _children(e: Column, sub: T.ArrayType) -> Column:
    return F.coalesce(e["entries"], F.array().cast(sub))


def _children_of(sub: T.ArrayType):
    return lambda e: _children(e, sub)


def levels(fields: Column, elem: T.StructType) -> list[tuple[Column, T.StructType]]:
    """The entries of every nesting level, each flattened into one array per record."""
    out = [(fields, elem)]
    col, t = fields, elem
    while (sub := sub_type(t)) is not None:
        col = F.flatten(F.transform(col, _children_of(sub)))
        t = sub.elementType
        out.append((col, t))
    return out


def with_number_texts(df: DataFrame, fields: str = "fields") -> DataFrame:
    """Adds ``_nums``: a map from the JVM text of floats and doubles to their shortest text, for the few
    whose texts may differ."""
    keys = [F.filter(F.transform(c, number_key), is_long_number) for c, _ in levels(F.col(fields), element_type(df, fields))]
    df = df.withColumn("_numkeys", F.array_distinct(F.concat(*keys)))
    return (df.withColumn("_numtexts", shortest_number_texts(F.col("_numkeys")))
            .withColumn(NUMS, F.map_from_arrays("_numkeys", "_numtexts"))
            .drop("_numkeys", "_numtexts"))


def value_text(e: Column, elem: T.StructType, style: str, nums: Column | None = None) -> Column:
    """The text form of an entry's value; maps rendered in ``style``; null for unknown classes."""
    nums = F.col(NUMS) if nums is None else nums
    sub = sub_type(elem)
    if sub is None:
        nested = F.lit("{}" if style == JAVA else "")
    else:
        nested = map_text(_children(e, sub), sub.elementType, style, nums)
    return F.when(e["value_class"] == "MapWritable", nested).otherwise(leaf_text(e, nums))


def map_text(entries: Column, elem: T.StructType, style: str, nums: Column | None = None) -> Column:
    """A map's entries sorted by name and rendered in ``style``; unknown values print empty."""
    pairs = F.sort_array(F.transform(entries, lambda e: F.struct(
        e["name"].alias("n"), F.coalesce(value_text(e, elem, style, nums), F.lit("")).alias("v"))))
    if style == JAVA:
        body = F.array_join(F.transform(pairs, lambda p: F.concat(p["n"], F.lit("="), p["v"])), ", ")
        return F.concat(F.lit("{"), body, F.lit("}"))
    return F.array_join(F.transform(pairs, lambda p: F.concat(p["n"], F.lit(":"), p["v"])), ",")


def has_unknown_class(fields: Column, elem: T.StructType) -> Column:
    """True when an entry at any depth has a value class outside :data:`KNOWN_CLASSES`."""
    parts = [F.exists(c, lambda e: ~e["value_class"].isin(*KNOWN_CLASSES)) for c, _ in levels(fields, elem)]
    out = parts[0]
    for p in parts[1:]:
        out = out | p
    return out


def first_unknown_class(fields: Column, elem: T.StructType) -> Column:
    """The first unknown value class in depth-first entry order, or null."""
    return F.try_element_at(F.filter(preorder_classes(fields, elem),
                                     lambda c: ~c.isin(*KNOWN_CLASSES)), F.lit(1))


def preorder_classes(entries: Column, elem: T.StructType) -> Column:
    """Every entry's value class, depth first: an entry, then its nested entries."""
    sub = sub_type(elem)
    if sub is None:
        return F.transform(entries, lambda e: e["value_class"])
    return F.flatten(F.transform(entries, lambda e: F.concat(
        F.array(e["value_class"]), preorder_classes(_children(e, sub), sub.elementType))))


def has_name_collision(entries: Column, elem: T.StructType) -> Column:
    """True when two entries of one map, at any depth, have the same name text."""
    here = F.size(F.array_distinct(F.transform(entries, lambda e: e["name"]))) < F.size(entries)
    sub = sub_type(elem)
    if sub is None:
        return here
    return here | F.exists(entries, lambda e: has_name_collision(_children(e, sub), sub.elementType))


def with_record_json(df: DataFrame, fields: str = "fields", name: str = "json") -> DataFrame:
    """Adds one JSON object per record: a member per entry name, LongWritable values as
    numbers and every other value as a string of its text form (nested maps in the Java
    rendering). Names that print alike give one member. Null when an entry of unknown class
    is present. Expects the ``_nums`` column of :func:`with_number_texts`.

    The sorted entries are materialised as a column first, so the duplicate-name check
    compares neighbours by reference instead of re-rendering the record per entry.
    """
    elem = element_type(df, fields)
    items = F.sort_array(F.transform(F.col(fields), lambda e: F.struct(
        e["name"].alias("n"),
        (e["value_class"] == "LongWritable").alias("l"),
        e["long_value"].alias("lv"),
        value_text(e, elem, JAVA).alias("t"))))
    df = df.withColumn("_items", items)

    def prev(i: Column) -> Column:
        return F.try_element_at(F.col("_items"), F.greatest(i, F.lit(1)))["n"]

    unique = F.filter("_items", lambda x, i: (i == 0) | (x["n"] != prev(i)))
    members = F.transform(unique, lambda x: F.struct(
        x["n"], F.when(x["l"], x["lv"].cast("variant")).otherwise(x["t"].cast("variant"))))
    obj = F.to_json(F.map_from_entries(members))
    js = F.when(has_unknown_class(F.col(fields), elem), F.lit(None).cast("string")).otherwise(obj)
    return df.withColumn(name, js).drop("_items")


def flatten_fields(df: DataFrame, fields: str = "fields", name: str = "flat") -> DataFrame:
    """Adds ``flat``, a ``map<string,string>`` of each top-level entry's name to its dump text
    (nested maps flattened to ``k:v,k:v``); names that print alike keep one value. Unknown
    classes map to null. Expects the ``_nums`` column of :func:`with_number_texts`."""
    elem = element_type(df, fields)
    items = F.sort_array(F.transform(F.col(fields), lambda e: F.struct(
        e["name"].alias("n"), value_text(e, elem, DUMP).alias("v"))))
    df = df.withColumn("_flat_items", items)

    def prev(i: Column) -> Column:
        return F.try_element_at(F.col("_flat_items"), F.greatest(i, F.lit(1)))["n"]

    unique = F.filter("_flat_items", lambda x, i: (i == 0) | (x["n"] != prev(i)))
    return df.withColumn(name, F.map_from_entries(unique)).drop("_flat_items")


def dump_line(key: Column, fields: Column, elem: T.StructType, nums: Column | None = None) -> Column:
    """``key TAB name=value TAB ...`` with top-level entries sorted by name (key and tab if empty)."""
    pairs = F.sort_array(F.transform(fields, lambda e: F.struct(
        e["name"].alias("n"), F.coalesce(value_text(e, elem, DUMP, nums), F.lit("")).alias("v"))))
    body = F.array_join(F.transform(pairs, lambda p: F.concat(p["n"], F.lit("="), p["v"])), "\t")
    return F.concat(key, F.lit("\t"), body)


def field_value(fields: Column, elem: T.StructType, name: str, nums: Column | None = None) -> Column:
    """The dump text of the top-level entry named ``name`` exactly; '' when absent or unknown."""
    hit = F.try_element_at(F.filter(fields, lambda e: e["name"] == F.lit(name)), F.lit(1))
    return F.coalesce(value_text(hit, elem, DUMP, nums), F.lit(""))


def select_fields(df: DataFrame, names: Sequence[str], fields: str = "fields",
                  prefix: str = "f") -> DataFrame:
    """Adds ``f1..fn``: the asked fields' values in order, '' for absent ones."""
    elem = element_type(df, fields)
    df = with_number_texts(df, fields)
    cols = [field_value(F.col(fields), elem, n).alias(f"{prefix}{i}") for i, n in enumerate(names, 1)]
    return df.select("*", *cols).drop(NUMS)


def projected_line(key: Column, values: Sequence[Column], shift: bool = False) -> Column:
    """``key TAB v1 TAB v2 ...``; with ``shift``, a tab precedes a value only once the body has
    text, so leading empty values vanish and later columns move left (the classic dump)."""
    if not shift:
        return F.concat(key, F.lit("\t"), F.concat_ws("\t", *values))
    body = F.aggregate(F.array(*values), F.lit(""),
                       lambda acc, v: F.when(acc == "", v).otherwise(F.concat(acc, F.lit("\t"), v)))
    return F.concat(key, F.lit("\t"), body)


def canonical_entries(entries: Column, elem: T.StructType) -> Column:
    """An order-free, comparable form of a map: entries sorted, floats compared by their text
    (which tells -0.0 from 0.0, unlike numeric equality), nested maps likewise."""
    sub = sub_type(elem)

    def one(e: Column) -> Column:
        parts = [e["name"].alias("name"), e["name_class"].alias("nc"), e["value_class"].alias("vc"),
                 e["long_value"].alias("l"), e["int_value"].alias("i"),
                 e["float_value"].cast("string").alias("f"), e["double_value"].cast("string").alias("d"),
                 e["bool_value"].alias("b"), e["text_value"].alias("t"), e["bytes_value"].alias("y")]
        if sub is not None:
            parts.append(F.when(e["entries"].isNotNull(), canonical_entries(e["entries"], sub.elementType))
                         .alias("m"))
        return F.struct(*parts)

    return F.sort_array(F.transform(entries, one))


def map_depth(entries: Column, elem: T.StructType) -> Column:
    """Depth of a non-empty map: 1, plus the deepest nested map's depth (an empty one counts 1)."""
    sub = sub_type(elem)
    if sub is None:
        return F.lit(1)
    nested = F.array_max(F.transform(
        F.filter(entries, lambda e: e["value_class"] == "MapWritable"),
        lambda e: F.when(F.size(_children(e, sub)) == 0, F.lit(1))
        .otherwise(map_depth(_children(e, sub), sub.elementType))))
    return 1 + F.coalesce(nested, F.lit(0))


def record_depth(fields: Column, elem: T.StructType) -> Column:
    """0 for an empty record, else :func:`map_depth`."""
    return F.when(F.size(fields) == 0, F.lit(0)).otherwise(map_depth(fields, elem)).cast("int")


def entry_rows(df: DataFrame, fields: str = "fields", keep: Sequence[str] = ("rec_id", "key")) -> DataFrame:
    """One row per top-level entry: ``entry_no`` (1-based), ``name``, ``is_long``, ``long_value``,
    ``value_text`` (Java rendering; null for longs and unknown classes) and ``unknown``."""
    elem = element_type(df, fields)
    df = with_number_texts(df, fields)
    ex = df.select(*keep, NUMS, F.posexplode(fields).alias("_i", "e"))
    e = F.col("e")
    is_long = e["value_class"] == "LongWritable"
    return ex.select(*keep, (F.col("_i") + 1).cast("long").alias("entry_no"), e["name"].alias("name"),
                     is_long.alias("is_long"), F.when(is_long, e["long_value"]).alias("long_value"),
                     F.when(~is_long, value_text(e, elem, JAVA)).alias("value_text"),
                     (~e["value_class"].isin(*KNOWN_CLASSES)).alias("unknown"))


def leaf_paths(df: DataFrame, fields: str = "fields", keep: Sequence[str] = ("rec_id",)) -> DataFrame:
    """One row per non-map entry at any depth, with its dotted ``path`` and ``depth``.

    An empty nested map gives one row of its own (class ``MapWritable``, value ''). Each level
    is an explode of the one above, so the work stays inside the record's task.
    """
    elem = element_type(df, fields)
    df = with_number_texts(df, fields)
    current = df.select(*keep, NUMS, F.explode(fields).alias("e")).select(
        *keep, NUMS, "e", F.col("e.name").alias("path"), F.lit(1).alias("depth"))
    t = elem
    out = []
    while True:
        sub = sub_type(t)
        e = F.col("e")
        is_map = e["value_class"] == "MapWritable"
        n_children = F.size(_children(e, sub)) if sub is not None else F.lit(0)
        leaf = current.where(~is_map | (n_children == 0)).select(
            *keep, "path", "depth", e["value_class"].alias("value_class"),
            F.when(is_map, F.lit("")).otherwise(leaf_text(e, F.col(NUMS))).alias("value"))
        out.append(leaf)
        if sub is None:
            break
        current = current.where(is_map & (n_children > 0)).select(
            *keep, NUMS, F.col("path").alias("_p"), F.col("depth").alias("_d"),
            F.explode(e["entries"]).alias("e")).select(
            *keep, NUMS, "e", F.concat("_p", F.lit("."), F.col("e.name")).alias("path"),
            (F.col("_d") + 1).alias("depth"))
        t = sub.elementType
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


def pair_key_text() -> Column:
    """The text of a pair record's key, whichever key slot its class sets; ``(null)`` if none."""
    return F.coalesce(F.col("key_long").cast("string"), F.col("key_int").cast("string"), F.col("key_text"),
                      F.lit("(null)"))


def pair_value_text() -> Column:
    """The text of a pair record's value; ``(null)`` when no value slot is set (NullWritable)."""
    return F.coalesce(F.col("value_long").cast("string"), F.col("value_text"),
                      hex_pairs(F.col("value_bytes")), F.lit("(null)"))
