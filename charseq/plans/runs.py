"""Named queries over the run history ``job_runs``: which outputs can be trusted, which not,
and which inputs still need a run. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from charseq.sources.tables import read_table
from charseq.sources.text_files import selected_text_files

CHAR_JOBS = ("distinct_chars", "char_frequency")


def is_complete(state: Column | None = None, marker: Column | None = None) -> Column:
    """A run is complete when it succeeded and its output carries the success marker."""
    state = F.col("state") if state is None else state
    marker = F.col("has_success_marker") if marker is None else marker
    return (state == "SUCCEEDED") & marker


def latest_complete_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and input directory, the newest complete run and the number of attempts."""
    runs = read_table(spark, data_dir, "job_runs")
    done = F.when(is_complete(), F.struct("run_id", "output_dir"))
    g = runs.groupBy("job", "input_dir").agg(F.max(done).alias("_d"), F.count(F.lit(1)).alias("n_attempts"))
    return g.where(F.col("_d").isNotNull()).select(
        "job", "input_dir", F.col("_d.run_id").alias("run_id"), F.col("_d.output_dir").alias("output_dir"),
        "n_attempts")


def incomplete_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs with an output directory that must not be read, why, and whether a later complete
    run of the same job and input replaces them."""
    runs = read_table(spark, data_dir, "job_runs")
    last_done = runs.where(is_complete()).groupBy("job", "input_dir").agg(F.max("run_id").alias("_last"))
    bad = runs.where(~F.coalesce(is_complete(), F.lit(False)) & F.col("output_dir").isNotNull())
    reason = (F.when(F.col("state") == "SUCCEEDED", "no_marker")
              .when(F.col("state").isNull(), "unknown").otherwise(F.lower("state")))
    j = bad.join(last_done, ["job", "input_dir"], "left")
    return j.select("run_id", "job", "output_dir", reason.alias("reason"),
                    F.coalesce(F.col("_last") > F.col("run_id"), F.lit(False)).alias("superseded"))


def pending_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text input directories with no complete run of a character job, and the last state."""
    dirs = selected_text_files(read_table(spark, data_dir, "text_files")).select("dir").distinct()
    wanted = dirs.select(F.explode(F.array(*[F.lit(j) for j in CHAR_JOBS])).alias("job"), "dir")
    runs = read_table(spark, data_dir, "job_runs").where(F.col("job").isin(*CHAR_JOBS))
    per = runs.groupBy("job", F.col("input_dir").alias("dir")).agg(
        F.max(F.when(is_complete(), F.lit(1))).alias("_done"),
        F.max(F.struct("run_id", "state")).alias("_last"))
    j = wanted.join(per, ["job", "dir"], "left")
    return j.where(F.col("_done").isNull()).select("job", "dir", F.col("_last.state").alias("last_state"))


LATEST_COMPLETE_RUN_SQL = """
SELECT job, input_dir, arg_max(run_id, run_id) FILTER (WHERE state = 'SUCCEEDED' AND has_success_marker) AS run_id,
       arg_max(output_dir, run_id) FILTER (WHERE state = 'SUCCEEDED' AND has_success_marker) AS output_dir,
       count(*) AS n_attempts
FROM job_runs GROUP BY job, input_dir
HAVING count(*) FILTER (WHERE state = 'SUCCEEDED' AND has_success_marker) > 0
"""

INCOMPLETE_RUNS_SQL = """
SELECT r.run_id, r.job, r.output_dir,
       CASE WHEN r.state = 'SUCCEEDED' THEN 'no_marker' WHEN r.state IS NULL THEN 'unknown' ELSE lower(r.state) END AS reason,
       EXISTS (SELECT 1 FROM job_runs c WHERE c.job = r.job AND c.input_dir = r.input_dir AND c.run_id > r.run_id
               AND c.state = 'SUCCEEDED' AND c.has_success_marker) AS superseded
FROM job_runs r
WHERE NOT coalesce(r.state = 'SUCCEEDED' AND r.has_success_marker, false) AND r.output_dir IS NOT NULL
"""

PENDING_INPUTS_SQL = """
WITH subdirs AS (SELECT path FROM text_files WHERE is_dir),
dirs AS (SELECT DISTINCT dir FROM text_files WHERE NOT is_dir AND dir NOT IN (SELECT path FROM subdirs)
         AND NOT starts_with(name, '_') AND NOT starts_with(name, '.')),
wanted AS (SELECT j.job, d.dir FROM dirs d, (VALUES ('distinct_chars'), ('char_frequency')) j(job))
SELECT w.job, w.dir,
       (SELECT r.state FROM job_runs r WHERE r.job = w.job AND r.input_dir = w.dir ORDER BY r.run_id DESC LIMIT 1) AS last_state
FROM wanted w
WHERE NOT EXISTS (SELECT 1 FROM job_runs r WHERE r.job = w.job AND r.input_dir = w.dir
                  AND r.state = 'SUCCEEDED' AND r.has_success_marker)
"""
