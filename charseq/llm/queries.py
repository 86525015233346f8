"""The corpus operations over a folder of tables, each as ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charseq.llm.exact_duplicates import exact_duplicates
from charseq.llm.html_text import page_text
from charseq.llm.licenses import license_spans, license_summary
from charseq.llm.minhash_copies import near_copies
from charseq.llm.mixing import mix_documents
from charseq.llm.piece_transducer import decode_pieces, default_model_file, encode_pieces
from charseq.llm.quality import score_quality, train_quality_scorer
from charseq.llm.repeated_lines import remove_repeated_lines
from charseq.llm.sharding import row_size, sharded
from charseq.llm.similar_texts import similar_texts
from charseq.llm.vector_search import top_products
from charseq.sources.tables import read_table

N_SHARDS = 24

MIX_LEVELS = {
    "domain": "CASE WHEN n_chars < 1000 THEN 'note' WHEN n_chars < 5000 THEN 'article' WHEN n_chars >= 5000 THEN 'book' END",
    "lang": "lang", "source": "source"}
MIX_WEIGHTS = {
    "domain": {"note": 1.0, "article": 3.0, "book": 2.0},
    "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 2.0}}
"""The tree of domains (by length of text), languages and sources, and what its nodes weigh."""


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes, with a checksum of each written text."""
    shards = sharded(read_table(spark, data_dir, "documents"), N_SHARDS)
    return shards.select(
        "doc_id", row_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License wording in every document, summed up per document."""
    return license_summary(license_spans(read_table(spark, data_dir, "documents")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth embedding."""
    return top_products(read_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0, k=5)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, each freed of passages that an earlier place of the corpus has."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def main_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = page_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "path")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as SentencePiece ids, and as decoded from these again."""
    model_file = default_model_file()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    decoded = decode_pieces(encode_pieces(docs, model_file).drop("text"), model_file)
    return decoded.select("doc_id", "piece_ids", F.size("piece_ids").cast("long").alias("n_pieces"), "decoded",
                          (F.xxhash64("decoded") == F.col("text_hash")).alias("exact"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether it is accepted."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weights = train_quality_scorer(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, weights).select("doc_id", "quality_score", "accepted")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents for half as many tokens as there are, mixed by domain, language and source. Small
    sources come up to three times."""
    docs = read_table(spark, data_dir, "documents")
    mixed = mix_documents(docs, MIX_LEVELS, MIX_WEIGHTS, share=0.5, max_epochs=3)
    return mixed.select("doc_id", "epoch", *(F.expr(e).alias(k) for k, e in MIX_LEVELS.items()), "n_chars")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of texts that are at least 80 % alike, directly or through others."""
    return similar_texts(read_table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies, of which the first is kept."""
    return near_copies(read_table(spark, data_dir, "documents"))
