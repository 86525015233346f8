"""Physical plans: map-side combining, pruned scans, no Python in keyed work, no shuffle in the dump."""

from pyspark.sql import functions as F

from charseq.operators import keyed as K
from charseq.operators.chars import char_frequency
from charseq.plans import keyed, records
from charseq.plans.export_jobs import dump_lines
from charseq.sinks import sequencefile
from charseq.sources.seq_tables import dump_files
from charseq.sources.tables import read_table
from charseq.sources.text_files import text_lines
from charseq.streaming.jobs import first_times


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_char_counts_combine_before_shuffle(spark, data_root):
    lines = text_lines(read_table(spark, f"{data_root}/sf0.01", "text_files"), keep=[])
    p = plan(char_frequency(lines))
    assert "partial_count" in p
    assert p.index("Exchange hashpartitioning") < p.index("partial_count")
    assert p.count("ArrowEvalPython") == 1


def test_keyed_scans_are_pruned_and_pure_jvm(spark, data_root):
    d = f"{data_root}/sf0.01"
    for df in (keyed.count_by_key(spark, d), keyed.group_ordered_values(spark, d),
               keyed.key_count_and_head(spark, d), keyed.ordered_values_with_rank(spark, d)):
        p = plan(df)
        assert "EvalPython" not in p
        assert "src_file" not in p and "emitted_at" not in p
    assert "PushedFilters: [IsNotNull(sort_value)]" in plan(keyed.group_ordered_values(spark, d)) or \
        "IsNotNull(sort_value)" in plan(keyed.group_ordered_values(spark, d))


def test_hot_key_values_are_combined_first(spark, data_root):
    kv = read_table(spark, f"{data_root}/sf0.01", "key_values")
    p = plan(K.group_ordered_values(kv, "key", "sort_value"))
    assert "hashpartitioning(key" in p and "partial_count" in p


def test_dump_does_not_shuffle_records(spark, data_root):
    d = f"{data_root}/sf0.01"
    files = dump_files(read_table(spark, d, "seq_files"))
    lines = dump_lines(files, read_table(spark, d, "seller_records"), read_table(spark, d, "seq_pairs"))
    p = plan(lines)
    assert "Exchange hashpartitioning" not in p and "Exchange rangepartitioning" not in p


def test_record_json_stays_in_its_task(spark, data_root):
    p = plan(records.records_to_json(spark, f"{data_root}/sf0.01").where(F.col("json").isNotNull()))
    # A narrow scan may be spread round-robin over the cores; rendering itself never shuffles.
    assert "hashpartitioning" not in p and "rangepartitioning" not in p


def test_first_times_never_sort_characters(spark):
    rows = [("a", 3), ("a", 2), ("a", 2), ("b", 5), ("c", None), ("c", 1)]
    chars = spark.createDataFrame(rows, "ch string, s long").select("ch", F.timestamp_seconds("s").alias("modified"))
    first = first_times(chars)
    assert "HashAggregate" in plan(first) and "Sort" not in plan(first)
    assert {r.ch: r.s for r in first.select("ch", F.unix_seconds("first_seen").alias("s")).collect()} == {
        "a": 2, "b": 5, "c": None}


def test_map_records_are_encoded_once_for_all_kinds_of_files(spark, data_root, monkeypatch):
    write, plans = sequencefile.write_encoded_records, []

    def watched(encoded, *args):
        plans.append(plan(encoded))
        return write(encoded, *args)

    monkeypatch.setattr(sequencefile, "write_encoded_records", watched)
    back = records.seqfile_write_roundtrip(spark, f"{data_root}/sf0.001")
    assert back.where("same").count() == back.count() > 0
    assert len(plans) > 1 and not any("Window" in p or "MapInArrow" in p for p in plans)
