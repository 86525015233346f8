"""The SequenceFile export jobs: map records to JSON Lines, and the tab-separated dump.

Outputs go to exactly the path given and never replace anything: if the path exists the job
fails. The JSON export writes into a fresh staging folder beside the target and publishes it
with one rename once Spark's committer has written every part and the ``_SUCCESS`` marker, so a
stopped export leaves nothing at the target and a restart simply runs again. (Rename is atomic
on HDFS and local file systems; object stores need a table format for the same guarantee.)
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from charseq.operators import records as R
from charseq.session import held_on_disk, materialize
from charseq.sinks.text import publish, publish_rows, write_lines, written_rows
from charseq.sources.record_bytes import map_json, map_line, records_of_contents, with_record_text
from charseq.sources.seq_tables import records_of
from charseq.sources.sequencefile import scan_export_directory


def json_records(records: DataFrame) -> DataFrame:
    """Records with their JSON object; ``json`` is null for records with an unknown class.

    Filter on :func:`exportable` rather than on a null ``json``: a filter on the rendered
    column would make the optimizer render every record twice.
    """
    return R.with_record_json(R.with_number_texts(records)).drop(R.NUMS)


def exportable(records: DataFrame) -> DataFrame:
    """Records without any entry of unknown class, the ones the JSON export writes."""
    return records.where(~R.has_unknown_class(F.col("fields"), R.element_type(records)))


def quarantined(records: DataFrame) -> DataFrame:
    """Records that cannot be exported: an unknown class or two entries printing one name."""
    elem = R.element_type(records)
    unknown = R.has_unknown_class(F.col("fields"), elem)
    collide = R.has_name_collision(F.col("fields"), elem)
    reason = F.when(unknown, "unknown_class").when(collide, "name_collision")
    return records.select("rec_id", "key", reason.alias("reason"),
                          F.when(unknown, R.first_unknown_class(F.col("fields"), elem)).alias("bad_class")) \
        .where(F.col("reason").isNotNull())


EXPORT_ORDER = ["key", "rec_id"]
"""Order of exported lines; the record id only splits long runs of one key between partitions."""


def export_lines(records: DataFrame, ordered: bool = True) -> DataFrame:
    """``rec_id``, ``key`` and ``json`` of all exportable records, in key order if ``ordered``."""
    lines = json_records(exportable(records)).select("rec_id", "key", "json")
    return lines.orderBy(*EXPORT_ORDER) if ordered else lines


def run_json_export(records: DataFrame, out: str, ordered: bool = True, quarantine: str | None = None) -> str:
    """Export map records as JSON Lines to ``out``, in key order unless ``ordered`` is False.

    Records with an unknown class go to ``quarantine`` as ``rec_id TAB key`` lines first (by
    default a new folder ``<out>.quarantine-<id>``), so a finished output always has its
    quarantine beside it. Each record is rendered, sorted and written once. Returns ``out``;
    :func:`exported_rows` reads it back.
    """
    _write_unknown(records, out, quarantine)
    lines = export_lines(records, ordered=False)
    if not ordered:
        return publish(lines, out, "json")
    with held_on_disk(lines) as rendered:
        return publish(rendered.orderBy(*EXPORT_ORDER), out, "json")


def exported(records: DataFrame, out: str, ordered: bool = True, quarantine: str | None = None) -> DataFrame:
    """:func:`run_json_export`, and the exported rows as :func:`exported_rows` gives them, from the
    same single sort."""
    _write_unknown(records, out, quarantine)
    return publish_rows(export_lines(records, ordered), out, "json").withColumnRenamed("line", "json")


def _write_unknown(records: DataFrame, out: str, quarantine: str | None) -> None:
    unknown = records.where(R.has_unknown_class(F.col("fields"), R.element_type(records)))
    write_lines(unknown, quarantine or f"{out.rstrip('/')}.quarantine-{uuid.uuid4().hex}",
                F.concat(F.col("rec_id").cast("string"), F.lit("\t"), F.col("key")))


def exported_rows(records: DataFrame, out: str) -> DataFrame:
    """``rec_id``, ``key``, ``json`` and line ``pos`` of an ordered export, as the output holds them."""
    with held_on_disk(exportable(records).select("rec_id", "key")) as rows:
        return written_rows(rows, EXPORT_ORDER, out).withColumnRenamed("line", "json")


def dump_lines_of(maps: DataFrame, pairs: DataFrame, names: Sequence[str] | None = None,
                  shift: bool = False, keep_unknown: bool = False) -> DataFrame:
    """Dump lines of map records (``ref, path, pos, key, fields``) and pair records already
    in text (``ref, path, pos, key, value``), with ``kind`` 'map' or 'pair'.

    Map records give ``key TAB name=value ...`` (all fields, sorted by name) or, with
    ``names``, the asked values in order (``shift`` drops leading empty values like the classic
    tool); pair records give ``key TAB value``. Unknown-class records are left out unless
    ``keep_unknown``. Every line is built inside its record's task: the dump never shuffles.
    """
    elem = R.element_type(maps)
    if not keep_unknown:
        maps = maps.where(~R.has_unknown_class(F.col("fields"), elem))
    maps = R.with_number_texts(maps)
    if names is None:
        line = R.dump_line(F.col("key"), F.col("fields"), elem)
    else:
        vals = [R.field_value(F.col("fields"), elem, n) for n in names]
        line = R.projected_line(F.col("key"), vals, shift=shift)
    map_lines = maps.select(F.lit("map").alias("kind"), "ref", "path", "pos", "key", line.alias("line"))
    pair_lines = pairs.select(F.lit("pair").alias("kind"), "ref", "path", "pos", "key",
                              F.concat(F.col("key"), F.lit("\t"), F.col("value")).alias("line"))
    return map_lines.unionByName(pair_lines)


def dump_lines(files: DataFrame, records: DataFrame, pairs: DataFrame,
               names: Sequence[str] | None = None, shift: bool = False,
               keep_unknown: bool = False) -> DataFrame:
    """Dump lines for the record tables: the records and pairs of ``files``."""
    maps = records_of(records, files, ("path",)).select(
        F.col("rec_id").alias("ref"), "path", "pos", "key", "fields")
    prs = records_of(pairs, files, ("path",)).select(
        F.col("pair_id").alias("ref"), "path", "pos", R.pair_key_text().alias("key"),
        R.pair_value_text().alias("value"))
    return dump_lines_of(maps, prs, names, shift, keep_unknown)


def write_undecodable(texts: DataFrame, where: Sequence[str], out: str) -> str:
    """Write place and problem of records that can't be decoded beside ``out``, as Parquet."""
    path = f"{out.rstrip('/')}.undecodable-{uuid.uuid4().hex}"
    texts.where(F.col("problem").isNotNull()).select(*where, "key", "problem").write.parquet(path)
    return path


def dump_directory(spark, directory: str, out: str, names: Sequence[str] | None = None,
                   shift: bool = False, ordered: bool = False) -> str:
    """Dump every SequenceFile of an export directory as text lines to ``out``.

    Files are chosen and read by their headers like the console tool did, but in parallel, and
    maps may nest to any depth. Records that can't be decoded go to a list beside ``out``. With
    ``ordered`` the lines follow the files' path order and record order (one sort).
    """
    files, maps, pairs = scan_export_directory(spark, directory)
    texts = materialize(with_record_text(maps, map_line(names, shift), ["file_id", "pos"]), "record_texts")
    write_undecodable(texts.join(files, "file_id"), ["path", "pos"], out)
    lines = texts.where(F.col("problem").isNull()).select("file_id", "pos", "key", "text").union(
        pairs.select("file_id", "pos", "key", "value"))
    if ordered:
        lines = lines.orderBy("file_id", "pos")
    return write_lines(lines, out, F.concat("key", F.lit("\t"), "text"))


def export_directory_json(spark, directory: str, out: str, ordered: bool = True) -> str:
    """The JSON Lines export of the map-record SequenceFiles directly in ``directory``, to ``out``.

    Maps may nest to any depth. Records that can't be decoded go to a list beside ``out``.
    """
    files, maps, _ = scan_export_directory(spark, directory)
    texts = materialize(with_record_text(maps, map_json, ["file_id", "pos"]), "record_texts")
    write_undecodable(texts.join(files, "file_id"), ["path", "pos"], out)
    return publish_json(texts, ["file_id", "pos"], out, ordered)


def publish_json(texts: DataFrame, where: list[str], out: str, ordered: bool = True) -> str:
    """Publish the rendered ``text`` of decodable records to ``out``, by key and then by place."""
    lines = texts.where(F.col("problem").isNull())
    return publish(lines.orderBy("key", *where) if ordered else lines, out, "text")


def dump_contents(contents: DataFrame, id_col: str, out: str) -> DataFrame:
    """Dump whole SequenceFiles kept in a binary column to ``out``. Returns every record with its
    ``line``, null where it can't be decoded; those are listed beside ``out``."""
    texts = with_record_text(records_of_contents(contents, id_col), map_line(), [id_col, "pos"])
    texts = materialize(texts, "record_texts")
    write_undecodable(texts, [id_col, "pos"], out)
    line = F.concat("key", F.lit("\t"), "text")
    write_lines(texts.where(F.col("problem").isNull()), out, line)
    return texts.select(id_col, "pos", line.alias("line"))


def export_contents_json(contents: DataFrame, id_col: str, out: str) -> DataFrame:
    """Export the map records of whole SequenceFiles kept in a binary column as JSON Lines to ``out``, in
    key order. Returns the exported records with ``json`` and ``line_no`` as the output holds them."""
    maps = records_of_contents(contents, id_col).where(F.col("value_class") == "MapWritable")
    texts = materialize(with_record_text(maps, map_json, [id_col, "pos"]), "record_texts")
    write_undecodable(texts, [id_col, "pos"], out)
    publish_json(texts, [id_col, "pos"], out)
    rows = texts.where(F.col("problem").isNull()).select("key", id_col, F.col("pos").alias("place"))
    return written_rows(rows, ["key", id_col, "place"], out).select(
        id_col, F.col("place").alias("pos"), "key", F.col("line").alias("json"), F.col("pos").alias("line_no"))
