"""Keyed and run-history queries against their SQL statements, run by DuckDB on the same tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from charseq.plans import keyed, keyed_sql, records, records_sql, runs

CASES = [
    (keyed.distinct_keys, keyed_sql.DISTINCT_KEYS),
    (keyed.count_by_key, keyed_sql.COUNT_BY_KEY),
    (keyed.group_ordered_values, keyed_sql.GROUP_ORDERED_VALUES),
    (keyed.group_first_row, keyed_sql.GROUP_FIRST_ROW),
    (keyed.key_count_and_head, keyed_sql.KEY_COUNT_AND_HEAD),
    (keyed.key_extremes, keyed_sql.KEY_EXTREMES),
    (keyed.ordered_values_with_rank, keyed_sql.ORDERED_VALUES_WITH_RANK),
    (keyed.key_value_dedup, keyed_sql.KEY_VALUE_DEDUP),
    (keyed.distinct_keys_per_file, keyed_sql.DISTINCT_KEYS_PER_FILE),
    (keyed.key_variant_groups, keyed_sql.KEY_VARIANT_GROUPS),
    (keyed.sink_key_value_text, keyed_sql.SINK_KEY_VALUE_TEXT),
    (keyed.sink_run_directory, keyed_sql.SINK_RUN_DIRECTORY),
    (keyed.approx_heavy_keys, keyed_sql.APPROX_HEAVY_KEYS_EXACT),
    (records.records_per_key, records_sql.RECORDS_PER_KEY),
    (records.record_count_per_file, records_sql.RECORD_COUNT_PER_FILE),
    (records.export_class_census, records_sql.EXPORT_CLASS_CENSUS),
    (records.field_name_census, records_sql.FIELD_NAME_CENSUS),
    (records.field_class_drift, records_sql.FIELD_CLASS_DRIFT),
    (records.latest_record_per_key, records_sql.LATEST_RECORD_PER_KEY),
    (records.format_pairs, records_sql.FORMAT_PAIRS),
    (records.scan_seqfile_pairs, records_sql.SCAN_SEQFILE_PAIRS),
    (records.scan_seqfile_directory, records_sql.SCAN_SEQFILE_DIRECTORY),
    (records.explode_chars, records_sql.EXPLODE_CHARS),
    (records.char_frequency_of_pair_values, records_sql.CHAR_FREQUENCY_OF_PAIR_VALUES),
    (records.nested_map_depth_census, records_sql.NESTED_MAP_DEPTH_CENSUS),
    (records.distinct_chars_of_record_text, records_sql.DISTINCT_CHARS_OF_RECORD_TEXT),
    (records.seqfile_record_quarantine, records_sql.SEQFILE_RECORD_QUARANTINE),
    (records.duplicate_records, records_sql.DUPLICATE_RECORDS),
    (runs.latest_complete_run, runs.LATEST_COMPLETE_RUN_SQL),
    (runs.incomplete_runs, runs.INCOMPLETE_RUNS_SQL),
    (runs.pending_inputs, runs.PENDING_INPUTS_SQL),
]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        v = v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, data_dir, query, sql):
    df = query(spark, data_dir)
    cols, expected = duck(data_dir, sql)
    assert df.columns == cols
    assert Counter(tuple(norm(v) for v in r) for r in df.collect()) == \
        Counter(tuple(norm(v) for v in r) for r in expected)
