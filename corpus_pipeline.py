"""A training corpus from raw documents, in stages.

Each stage takes (spark, docs, folder of the landed tables) and returns the documents
it keeps, with all their columns; the last returns their tokens.  :func:`run` stores
what each stage returns in the shared folder and gives that to the next one, so a lost
executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import jobs, piece_tokens, quality_votes, simhash, template_leaks, toxicity
from encore.session import materialize
from encore.sources.raw import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold."""
    model = jobs.fit_document_toxicity(docs, read_table(spark, root, "labels", ["doc_id", "toxic"]))
    return toxicity.score(docs, model).where(F.col("score") < jobs.TOXIC_FROM).select("row.*")


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_votes.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_first(docs, shingle=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    leaks = template_leaks.find_leaks(docs, read_table(spark, root, "benchmark", ["item_id", "text"]))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The piece ids of each document, their number, and whether they decode to its text."""
    texts = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("digest"))
    return piece_tokens.encode_documents(texts, piece_tokens.read_model()).select(
        "row.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        (F.xxhash64("decoded") == F.col("row.digest")).alias("restored"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sentencepiece tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
