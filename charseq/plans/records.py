"""Named queries over SequenceFile exports: ``seq_files``, ``seller_records``, ``seq_pairs``.

Each takes ``(spark, data_dir)``. Jobs that write output use fresh folders under the session's
shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from charseq.functions.chars import explode_chars as explode_chars_op
from charseq.operators import records as R
from charseq.functions.positions import with_global_position
from charseq.operators.asof import with_latest_state
from charseq.operators.chars import char_frequency
from charseq.operators.joins import checked_broadcast
from charseq.plans.char_jobs import rank_characters
from charseq.plans.export_jobs import (dump_contents, dump_lines, export_contents_json, exportable, exported, json_records,
                                       quarantined)
from charseq.plans.text import DAY
from charseq.session import fresh_path, materialize
from charseq.sinks.batches import BatchTable
from charseq.sinks.text import publish_rows, write_lines, write_lines_and_keep
from charseq.sources.seq_tables import (direct_files, directory_files, dump_files, export_files,
                                        records_of)
from charseq.sources.tables import read_table
from charseq.sources.text_files import widen

SELECT_NAMES = ["url", "seller_id", "nope", "seller_id"]
PROJECTED_NAMES = ["nick", "item_count", "nope", "stats", "nick"]
SHIFTED_NAMES = ["nope", "nick", "note", "rating"]


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    # Rendering a record is heavy per row: spread a narrow scan over every core first.
    return widen(read_table(spark, data_dir, "seller_records"))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "seq_files")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "seq_pairs")


def scan_seqfile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per top-level entry of every map record, longs kept apart from other classes."""
    rows = R.entry_rows(_records(spark, data_dir))
    return rows.select("rec_id", "entry_no", "key", "name", "is_long", "long_value", "value_text", "unknown")


def scan_seqfile_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair record as text key and text value, with its file's header classes."""
    prs = records_of(_pairs(spark, data_dir), _files(spark, data_dir), ("key_class", "value_class"))
    return prs.select("pair_id", R.pair_key_text().alias("key"), R.pair_value_text().alias("value"),
                      "key_class", "value_class")


def scan_seqfile_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records of each export directory's files, map and pair records in one table."""
    files = directory_files(_files(spark, data_dir))
    maps = records_of(_records(spark, data_dir), files, ("dir", "path")).select(
        "dir", "path", F.lit("map").alias("kind"), F.col("rec_id").alias("ref"), "key",
        F.lit(None).cast("string").alias("value"))
    prs = records_of(_pairs(spark, data_dir), files, ("dir", "path")).select(
        "dir", "path", F.lit("pair").alias("kind"), F.col("pair_id").alias("ref"),
        R.pair_key_text().alias("key"), R.pair_value_text().alias("value"))
    return maps.unionByName(prs)


def records_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each map record as one JSON object (null when a class is unknown)."""
    return json_records(_records(spark, data_dir)).select("rec_id", "key", "json")


def format_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each map record as a dump line: key, then sorted tab-separated ``name=value``."""
    recs = _records(spark, data_dir)
    elem = R.element_type(recs)
    recs = R.with_number_texts(recs)
    return recs.select("rec_id", R.dump_line(F.col("key"), F.col("fields"), elem).alias("line"))


def flatten_nested_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per top-level entry with its value as flat text (nested maps as ``k:v,k:v``)."""
    recs = _records(spark, data_dir)
    elem = R.element_type(recs)
    recs = R.with_number_texts(recs)
    ex = recs.select("rec_id", R.NUMS, F.explode("fields").alias("e"))
    return ex.select("rec_id", F.col("e.name").alias("name"),
                     R.value_text(F.col("e"), elem, R.DUMP).alias("value"))


def format_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair record as ``key TAB value``."""
    prs = _pairs(spark, data_dir)
    return prs.select("pair_id", F.concat(R.pair_key_text(), F.lit("\t"), R.pair_value_text()).alias("line"))


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields url, seller_id, nope, seller_id of each record, '' when absent."""
    out = R.select_fields(_records(spark, data_dir), SELECT_NAMES)
    return out.select("rec_id", "key", *[f"f{i}" for i in range(1, len(SELECT_NAMES) + 1)])


def _export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records_of(_records(spark, data_dir), export_files(_files(spark, data_dir)))


def seqfile_to_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON Lines export in key order, written to a new path; rows with their line number."""
    return exported(_export_records(spark, data_dir), fresh_path(spark, "seq_to_json")).select("key", "json", "pos")


def seqfile_to_json_unordered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON Lines export without ordering, so without a shuffle."""
    rows = exported(_export_records(spark, data_dir), fresh_path(spark, "seq_to_json_unordered"), ordered=False)
    return rows.select("rec_id", "json")


def _dump(spark: SparkSession, data_dir: str, names=None, shift: bool = False,
          keep_unknown: bool = False) -> DataFrame:
    files = dump_files(_files(spark, data_dir))
    return dump_lines(files, _records(spark, data_dir), _pairs(spark, data_dir), names=names, shift=shift,
                      keep_unknown=keep_unknown)


def _rec_ref(df: DataFrame) -> DataFrame:
    ref = F.concat(F.when(F.col("kind") == "map", "r").otherwise("p"), F.col("ref").cast("string"))
    return df.select(ref.alias("rec_ref"), "line")


def seqfile_dump_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full dump of every export directory, written as text; records with an unknown
    class are written to a quarantine list beside it instead."""
    out = fresh_path(spark, "seq_dump")
    files = dump_files(_files(spark, data_dir))
    bad = quarantined(records_of(_records(spark, data_dir), files)).where(F.col("reason") == "unknown_class")
    bad.write.mode("errorifexists").parquet(f"{out}.quarantine")
    return _rec_ref(write_lines_and_keep(_dump(spark, data_dir), out))


def seqfile_dump_projected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dump with the field list nick, item_count, nope, stats, nick; columns kept aligned.

    Every record is dumped: a field of an unknown class prints empty."""
    lines = _dump(spark, data_dir, PROJECTED_NAMES, keep_unknown=True)
    write_lines(lines, fresh_path(spark, "seq_dump_projected"))
    return _rec_ref(lines)


def seqfile_dump_shifted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The projected dump of map records with leading empty values dropped, as the classic tool."""
    lines = _dump(spark, data_dir, SHIFTED_NAMES, shift=True, keep_unknown=True).where(F.col("kind") == "map")
    write_lines(lines, fresh_path(spark, "seq_dump_shifted"))
    return lines.select(F.col("ref").alias("rec_id"), "line")


def seqfile_dump_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full dump with each line's file path and record position."""
    return _dump(spark, data_dir).select("path", "pos", "line")


def record_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per SequenceFile, header-only files included with zero."""
    files = _files(spark, data_dir).where(F.col("key_class").isNotNull())
    counts = (_records(spark, data_dir).select("file_id", "pos")
              .unionByName(_pairs(spark, data_dir).select("file_id", "pos"))
              .groupBy("file_id").agg(F.count(F.lit(1)).alias("n"), F.max("pos").alias("max_pos")))
    j = files.join(counts, "file_id", "left")
    return j.select("path", "key_class", "value_class", F.coalesce("n", F.lit(0)).alias("n"), "max_pos")


def export_class_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """SequenceFiles grouped by directory, header classes and compression, with record counts."""
    files = _files(spark, data_dir).where(F.col("key_class").isNotNull())
    counts = (_records(spark, data_dir).select("file_id").unionByName(_pairs(spark, data_dir).select("file_id"))
              .groupBy("file_id").agg(F.count(F.lit(1)).alias("_n")))
    j = files.join(counts, "file_id", "left")
    return j.groupBy("dir", "key_class", "value_class", "compression").agg(
        F.count(F.lit(1)).alias("n_files"), F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_records"))


def records_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map records per seller key and the number of files they span."""
    return _records(spark, data_dir).groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("file_id").alias("n_files"))


def _newest_per_key(recs: DataFrame) -> DataFrame:
    newest = F.max(F.struct("modified", "pos", "rec_id", "file_id", "n_fields", "dir")).alias("_m")
    return recs.groupBy("key").agg(newest)


def latest_record_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller key, the record of the newest file, last position, largest id."""
    recs = records_of(_records(spark, data_dir), _files(spark, data_dir), ("modified", "dir")) \
        .withColumn("n_fields", F.size("fields"))
    g = _newest_per_key(recs)
    return g.select("key", F.col("_m.rec_id").alias("rec_id"), F.col("_m.file_id").alias("file_id"),
                    F.col("_m.modified").alias("modified"), F.col("_m.n_fields").alias("n_fields"))


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of records equal in key and entries (order ignored, floats by bits).

    A 64-bit digest of (key, canonical entries) is counted first, so only the 8-byte digests
    of all records are shuffled; the full canonical forms are grouped only for records whose
    digest repeats.
    """
    recs = _records(spark, data_dir)
    elem = R.element_type(recs)
    canon = recs.select("rec_id", "key", R.canonical_entries(F.col("fields"), elem).alias("_c")) \
        .withColumn("_h", F.xxhash64("key", "_c"))
    repeated = canon.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_h")
    candidates = canon.join(checked_broadcast(repeated), "_h", "left_semi")
    g = candidates.groupBy("key", "_c").agg(F.min("rec_id").alias("first_rec_id"), F.count(F.lit(1)).alias("n"),
                                            F.sort_array(F.collect_list("rec_id")).alias("rec_ids"))
    return g.where(F.col("n") >= 2).select("first_rec_id", "key", "n", "rec_ids")


def _top_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = _records(spark, data_dir)
    return recs.select("rec_id", "key", F.explode("fields").alias("e")).select(
        "rec_id", "key", F.col("e.name").alias("name"), F.col("e.value_class").alias("value_class"))


def field_name_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level field name and value class: records carrying it and their distinct keys.

    Each record's distinct (name, class) pairs are formed inside the record, so no shuffle is
    needed to count a record once.
    """
    recs = _records(spark, data_dir)
    pairs = F.array_distinct(F.transform("fields", lambda e: F.struct(
        e["name"].alias("name"), e["value_class"].alias("value_class"))))
    per_rec = recs.select("key", F.explode(pairs).alias("p")).select("key", "p.name", "p.value_class")
    return per_rec.groupBy("name", "value_class").agg(
        F.count(F.lit(1)).alias("n_records"), F.countDistinct("key").alias("n_keys"))


def field_class_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field names seen with more than one value class, and entries off the usual class."""
    per_class = _top_entries(spark, data_dir).groupBy("name", "value_class").agg(F.count(F.lit(1)).alias("c"))
    g = per_class.groupBy("name").agg(
        F.sort_array(F.collect_list("value_class")).alias("classes"),
        F.sum("c").alias("_total"),
        F.min(F.struct((-F.col("c")).alias("neg"), F.col("value_class"))).alias("_top"))
    return g.where(F.size("classes") >= 2).select(
        "name", "classes", (F.col("_total") + F.col("_top.neg")).cast("long").alias("n_minor"))


def nested_map_depth_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records counted by how deep their maps nest."""
    recs = _records(spark, data_dir)
    elem = R.element_type(recs)
    return recs.select(R.record_depth(F.col("fields"), elem).alias("depth")).groupBy("depth").agg(
        F.count(F.lit(1)).alias("n"))


def nested_fields_to_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per leaf value at any depth with its dotted name path."""
    return R.leaf_paths(_records(spark, data_dir)).select("rec_id", "path", "depth", "value_class", "value")


def char_frequency_of_pair_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character counts over the text values of pair records, line terminators excluded, with
    each character's rank in byte order."""
    vals = _pairs(spark, data_dir).where(F.col("value_text").isNotNull()).select(
        F.regexp_replace("value_text", r"[\r\n]", "").alias("line"))
    return rank_characters(char_frequency(vals)).select("ch", "n", "pos")


def distinct_chars_of_record_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters of all record text (keys, names, Text values at any depth) and the number of
    strings containing each."""
    recs = _records(spark, data_dir)
    elem = R.element_type(recs)
    lv = R.levels(F.col("fields"), elem)
    names = F.flatten(F.array(*[F.transform(c, lambda e: e["name"]) for c, _ in lv]))
    texts = F.flatten(F.array(*[F.transform(F.filter(c, lambda e: e["value_class"] == "Text"),
                                            lambda e: e["text_value"]) for c, _ in lv]))
    strings = recs.select(F.explode(F.concat(F.array("key"), names, texts)).alias("s"))
    chars = strings.select(F.explode(F.array_distinct(F.split(F.col("s"), "", -1))).alias("ch")).where(F.col("ch") != "")
    return chars.groupBy("ch").agg(F.count(F.lit(1)).alias("n_strings"))


def seqfile_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be exported, with the reason, written apart and read back."""
    bad = quarantined(_records(spark, data_dir))
    path = fresh_path(spark, "record_quarantine")
    bad.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("rec_id", "key", "reason", "bad_class")


def sink_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record JSON objects written as JSON Lines to exactly one new path, read back."""
    records = exportable(_records(spark, data_dir))
    rows = json_records(records).select("rec_id", "json")
    return publish_rows(rows, fresh_path(spark, "json_lines"), "json").select("rec_id", "line")


def json_export_per_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON export run once per export directory, each into its own output folder."""
    files = export_files(_files(spark, data_dir))
    recs = records_of(_records(spark, data_dir), files, ("dir",))
    js = json_records(exportable(recs)).select("dir", "rec_id", "key", "json")
    ranked = with_global_position(js, ["dir", "key", "rec_id"], "_g")
    first = ranked.groupBy("dir").agg(F.min("_g").alias("_g0"))
    out = ranked.join(checked_broadcast(first), "dir").withColumn("pos", F.col("_g") - F.col("_g0") + 1).drop("_g", "_g0")
    out = out.orderBy("dir", "pos")
    base = fresh_path(spark, "json_per_directory")
    out.select("json", F.col("dir").alias("export_dir")).write.mode("errorifexists") \
        .partitionBy("export_dir").text(base)
    return out.select("dir", "rec_id", "json", "pos")


def seller_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each export directory's newest record per seller into a snapshot, directories
    applied in the order of their latest file time (then name), one commit each."""
    files = direct_files(_files(spark, data_dir))
    recs = records_of(_records(spark, data_dir), files, ("modified", "dir"))
    newest = recs.groupBy("dir", "key").agg(
        F.max(F.struct("modified", "pos", "rec_id")).alias("_m"))
    newest = materialize(newest.select("dir", "key", F.col("_m.rec_id").alias("rec_id")), "seller_newest")
    # Batches in order of their latest file time, then name: only directory names reach the driver.
    order = (files.groupBy("dir").agg(F.max("modified").alias("_t"))
             .join(newest.select("dir").distinct(), "dir", "left_semi")
             .orderBy("_t", "dir").collect())
    table = BatchTable(spark, fresh_path(spark, "seller_snapshot"), "key string, rec_id bigint, dir string")
    for number, row in enumerate(order):
        table.append(newest.where(F.col("dir") == row["dir"]), number)
    return snapshot_view(table)


def snapshot_view(table: BatchTable) -> DataFrame:
    """The snapshot: per key the newest committed row and how many batches touched the key."""
    g = table.read().groupBy("key").agg(F.max_by(F.struct("rec_id", "dir"), "batch").alias("_v"),
                                        F.count("*").alias("n_versions"))
    return g.select("key", "_v.rec_id", "_v.dir", "n_versions")


def seqfile_write_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the map records back as real SequenceFiles, one per listed file with its stored
    classes and compression, read them with the record scan and compare with the table."""
    from charseq.sinks.sequencefile import encoded_map_records, stored_compression, write_encoded_records
    from charseq.sources.sequencefile import read_map_records

    recs = _records(spark, data_dir)
    elem = R.element_type(recs)
    fields_type = recs.schema["fields"].dataType
    files = _files(spark, data_dir).where(~F.col("is_dir") & (F.col("value_class") == "MapWritable"))
    # The written position: the table's position, ties (repeated positions) by record id. A
    # file is written by one task, so numbering per file adds no skew beyond the write itself.
    writable = recs.where(~R.has_unknown_class(F.col("fields"), elem)).withColumn(
        "_wpos", (F.row_number().over(Window.partitionBy("file_id").orderBy("pos", "rec_id")) - 1).cast("long"))
    # One entry per file (a listing, not data) decides which part file each record goes to.
    listing = files.select("file_id", "compression", "codec").orderBy("file_id").collect()
    groups: dict[tuple, list[int]] = {}
    for f in listing:
        groups.setdefault((stored_compression(f["compression"]), f["codec"]), []).append(f["file_id"])
    base = fresh_path(spark, "seqfile_roundtrip")
    # Records are numbered and encoded once, into a folder for each kind of compression.
    index = spark.createDataFrame([(fid, gi, i) for gi, ids in enumerate(groups.values()) for i, fid in enumerate(ids)],
                                  "file_id bigint, _group int, _fidx int")
    placed = writable.join(checked_broadcast(index), "file_id").drop("pos").withColumnRenamed("_wpos", "pos")
    encoded = encoded_map_records(placed, ["_group", "_fidx", "pos"])
    encoded.write.partitionBy("_group").parquet(f"{base}/encoded")
    written = []
    for gi, ((compression, codec), ids) in enumerate(groups.items()):
        part = spark.read.schema(encoded.schema).parquet(f"{base}/encoded").where(F.col("_group") == gi)
        out = f"{base}/group={gi}"
        write_encoded_records(part, out, "_fidx", len(ids), compression, codec)
        written += [(fid, f"{out}/part-r-{i:05d}") for i, fid in enumerate(ids)]
    back = read_map_records(spark, written, fields_type)
    orig = writable.select("rec_id", "file_id", F.col("_wpos").alias("pos"), F.col("key").alias("_k"),
                           R.canonical_entries(F.col("fields"), elem).alias("_c"))
    j = back.join(orig, ["file_id", "pos"], "left")
    same = F.coalesce((F.col("key") == F.col("_k")) &
                      (R.canonical_entries(F.col("fields"), elem) == F.col("_c")), F.lit(False))
    return j.select("rec_id", "key", F.size("fields").cast("int").alias("n_entries"), same.alias("same"))


def explode_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per code point of each pair record's text value, with its 1-based position."""
    vals = _pairs(spark, data_dir).where(F.col("value_text").isNotNull()).select("pair_id", "value_text")
    return explode_chars_op(vals, "value_text", keep=["pair_id"]).select("pair_id", "idx", "ch")


def seqfile_bytes_dump_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dump of whole SequenceFiles kept as bytes: every record's line, null if undecodable."""
    contents = read_table(spark, data_dir, "seq_contents")
    return dump_contents(contents, "content_id", fresh_path(spark, "bytes_dump")).select("content_id", "pos", "line")


def seqfile_bytes_to_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON Lines export of the map records of whole SequenceFiles kept as bytes."""
    contents = read_table(spark, data_dir, "seq_contents")
    return export_contents_json(contents, "content_id", fresh_path(spark, "bytes_to_json"))


SELLER_COLUMNS = {
    "seller_id": "bigint", "nick": "string", "item_count": "bigint", "rating": "float", "score": "double",
    "verified": "boolean", "region": "string", "last_login": "timestamp"}
"""Columns of the typed seller table; each holds the entry of the same name."""


def typed_sellers(records: DataFrame, names: dict[str, str] = SELLER_COLUMNS) -> DataFrame:
    """``records`` with a typed column for each of ``names`` and ``rejected``, the names of entries whose
    class or text doesn't fit their column. Missing, NullWritable and valueless entries give null."""
    def number(e: Column) -> Column:
        text = F.when(e["text_value"].rlike(r"^-?[0-9]+\z"), e["text_value"].try_cast("bigint"))
        return F.coalesce(e["long_value"], e["int_value"].cast("bigint"), F.when(e["value_class"] == "Text", text))

    by_kind = {"bigint": number, "string": lambda e: e["text_value"], "float": lambda e: e["float_value"],
               "double": lambda e: e["double_value"], "boolean": lambda e: e["bool_value"],
               "timestamp": lambda e: F.when(F.abs(e["long_value"] / 1000) < 2 ** 63 / 10 ** 6, F.timestamp_millis(e["long_value"]))}
    named = lambda name: F.filter("fields", lambda e: e["name"] == F.lit(name))
    found = records.withColumns({f"_{n}": F.get(named(n), F.lit(0)) for n in names})
    slots = [f for f in R.element_type(records).fieldNames() if f not in ("name", "name_class", "value_class")]
    rejected = []
    for name, kind in names.items():
        e = F.col(f"_{name}")
        valued = e.isNotNull() & (e["value_class"] != "NullWritable") & (
            F.coalesce(*(e[s].cast("string") if s != "entries" else F.size(e[s]).cast("string") for s in slots)).isNotNull())
        rejected.append(F.when(valued & by_kind[kind](e).isNull(), F.lit(name)))
    typed = found.withColumns({n: by_kind[k](F.col(f"_{n}")) for n, k in names.items()} | {
        "rejected": F.array_compact(F.array(*rejected))})
    return typed.drop(*(f"_{n}" for n in names))


def seller_table_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map records as a typed table partitioned by export day, written and read back; values that
    don't fit their column are written apart."""
    files = export_files(_files(spark, data_dir))
    records = records_of(_records(spark, data_dir), files, ("dir",))
    typed = typed_sellers(records).withColumn("day", F.regexp_extract("dir", DAY, 1).try_cast("date"))
    out = fresh_path(spark, "seller_table")
    typed.select("rec_id", F.explode("rejected").alias("name")).write.parquet(f"{out}.rejected")
    table = typed.select("rec_id", "day", "key", *SELLER_COLUMNS, F.size("rejected").alias("n_rejected"))
    table.write.partitionBy("day").parquet(out)
    return spark.read.schema(table.schema).parquet(out).select(table.columns)


def seller_change_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that were added, removed or changed between successive records of a seller, written and
    read back.

    Records travel once, to their key's predecessor; a hot key's records are ordered by their small
    places first, and only then meet their fields, pair by pair.
    """
    files = export_files(_files(spark, data_dir))
    records = records_of(_records(spark, data_dir), files, ("modified",))
    order = ["key", "modified", "pos", "rec_id"]
    places = with_global_position(records.select(*order), order, "_at").select("rec_id", "key", "_at")
    places = materialize(places, "record_order")
    before = places.select((F.col("_at") + 1).alias("_at"), F.col("rec_id").alias("prev_rec_id"), F.col("key").alias("_k"))
    steps = places.join(before, "_at").where(F.col("key") == F.col("_k")).select("key", "rec_id", "prev_rec_id")

    elem = R.element_type(records)
    values = materialize(records.select("rec_id", F.transform("fields", lambda e: F.struct(
        e["name"].alias("name"), e["name_class"].alias("name_class"),
        R.canonical_entries(F.array(e), elem).alias("value"))).alias("fields")), "record_fields")
    later = values.select("rec_id", F.col("fields").alias("later"))
    earlier = values.select(F.col("rec_id").alias("prev_rec_id"), F.col("fields").alias("earlier"))
    pairs = steps.join(later, "rec_id").join(earlier, "prev_rec_id")
    same_field = lambda a, b: (a["name"] == b["name"]) & (a["name_class"] == b["name_class"])
    tagged = lambda fields, change: F.transform(fields, lambda e: F.struct(
        e["name"].alias("name"), e["name_class"].alias("name_class"), F.lit(change).alias("change")))
    missing = lambda a, b: F.filter(a, lambda e: ~F.exists(b, lambda o: same_field(e, o)))
    changed = F.filter("later", lambda e: F.exists("earlier", lambda o: same_field(e, o) & (e["value"] != o["value"])))
    changes = F.concat(tagged(missing(F.col("later"), F.col("earlier")), "added"),
                       tagged(missing(F.col("earlier"), F.col("later")), "removed"), tagged(changed, "changed"))
    log = pairs.select("key", "rec_id", "prev_rec_id", F.explode(changes).alias("c")).select(
        "key", "rec_id", "prev_rec_id", "c.*")
    return materialize(log, "seller_changes")


def seller_asof_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyed row with its seller's record as exported when the row was emitted.

    The written table also holds the record's fields; they join by record, after the matching.
    """
    records = records_of(read_table(spark, data_dir, "seller_records"), export_files(_files(spark, data_dir)), ("modified",))
    exports = records.groupBy("key", F.col("modified").alias("exported_at")).agg(
        F.max(F.struct("pos", "rec_id"))["rec_id"].alias("rec_id"))
    rows = read_table(spark, data_dir, "key_values").dropDuplicates(["kv_id"]).select(
        "kv_id", "key", "sort_value", "value", "emitted_at")
    # Written first, so that the rows of a record that many keyed rows share can be split in the join.
    matched = materialize(with_latest_state(rows, exports, "key", "emitted_at", "exported_at", "kv_id"), "matched_rows")
    joined = materialize(matched.join(records.select("rec_id", "fields"), "rec_id", "left"), "rows_with_sellers")
    return joined.select(*rows.columns, "rec_id", "exported_at")


def presence_periods(days: DataFrame, key: str = "key", day: str = "day") -> DataFrame:
    """The longest runs of successive days on which each key is present; days on which no key is, don't count.

    ``days`` may repeat rows. Each key is first reduced to its distinct days, which the calendar bounds.
    """
    present = materialize(days.select(F.col(key).alias("key"), F.col(day).alias("day")).where("day is not null").distinct(), "present")
    calendar = present.select("day").distinct().withColumn("number", F.row_number().over(Window.orderBy("day")))
    numbered = present.join(F.broadcast(calendar), "day")
    run = F.col("number") - F.row_number().over(Window.partitionBy("key").orderBy("day"))
    periods = numbered.withColumn("run", run).groupBy("key", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("n_days"),
        (F.max("number") + 1).alias("number"))
    return periods.join(F.broadcast(calendar.withColumnRenamed("day", "missing_from")), "number", "left").select(
        F.col("key").alias(key), "first_day", "last_day", "n_days", "missing_from")


def seller_presence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each seller was part of the daily exports, written and read back."""
    records = records_of(read_table(spark, data_dir, "seller_records"), export_files(_files(spark, data_dir)), ("dir",))
    days = records.select("key", F.regexp_extract("dir", DAY, 1).try_cast("date").alias("day"))
    return materialize(presence_periods(days), "seller_presence")
