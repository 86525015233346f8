"""The corpus pipeline, stage by stage."""

import corpus_pipeline
from charseq.sources.tables import read_table


def test_every_stage_keeps_a_part_of_its_input(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = {r.doc_id: r.text for r in docs.collect()}
        docs = stage(spark, docs, data_dir)
        rows = docs.collect()
        assert rows and {r.doc_id for r in rows} <= set(before), name
        assert all(before[r.doc_id] == r.text for r in rows), name
        assert docs.columns[:len(columns)] == columns, name
        docs = spark.createDataFrame(rows, docs.schema)
    assert docs.columns[len(columns):] == ["piece_ids", "n_pieces"]


def test_run_on_an_empty_table(spark, data_dir, tmp_path):
    read_table(spark, data_dir, "labels").write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, data_dir, "documents").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
