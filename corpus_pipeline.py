"""Training corpus pipeline: from raw documents to the token ids of a clean, balanced mix.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with the columns
of ``documents``; the last stage adds the ids. :func:`run` writes every stage's result to the
shared work folder and hands it to the next.

Null and blank texts don't pass the first stage. Documents without an id can't be told apart by it,
so the two stages that drop copies leave them in. Rows that repeat an id stay or go together, and
further columns are kept. An empty table passes all stages as an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from charseq.llm.exact_duplicates import exact_duplicates
from charseq.llm.mixing import mix_documents
from charseq.llm.piece_transducer import default_model_file, encode_pieces
from charseq.llm.quality import score_quality, train_quality_scorer
from charseq.llm.similar_texts import similar_texts
from charseq.session import materialize
from charseq.sources.tables import read_table

LANGUAGE_WEIGHTS = {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 2.0}
MIX_SHARE = 0.8
SCRATCH = "_pipeline_"
"""Names of columns that exist only inside a stage begin with this."""


def accept_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    weights = train_quality_scorer(docs, read_table(spark, data_dir, "labels"))
    scored = score_quality(docs, weights, score_col=f"{SCRATCH}score", accepted_col=f"{SCRATCH}accepted")
    return scored.where(f"{SCRATCH}accepted").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    copies = exact_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    others = similar_texts(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents for ``MIX_SHARE`` of all words, mixed by language and source, each at most once."""
    levels = {"lang": "lang", "source": "source"}
    return mix_documents(docs, levels, {"lang": LANGUAGE_WEIGHTS}, share=MIX_SHARE,
                         epoch_col=f"{SCRATCH}epoch").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with the SentencePiece ids of their texts."""
    return encode_pieces(docs, default_model_file()).withColumn("n_pieces", F.size("piece_ids").cast("long"))


STAGES = [
    ("quality classifier", accept_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_similar),
    ("source mixing", balance_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
