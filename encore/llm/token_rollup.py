"""Token counts by source, language and tokenizer version, kept current by changes.

Changes arrive in batches.  Each row is one image of a document with a sign: +1 for an
inserted document, -1 for a deleted one; a revision is the old image with -1 and the new
one with +1.  Only the changed documents are counted, and each batch adds one small table
of signed totals.  The current totals are their sum.

A batch is written under a name of its own and then committed by a row that names it.
Readers see committed batches only, and a batch that arrives again, or whose first
attempt broke off, counts once.
"""

from __future__ import annotations

import base64
import os
import uuid
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"
_COMMITS = "batch string, attempt string"
# How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> bytes:
    """A vocabulary file's content: lines of a token in base64 and its rank."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("counting", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def count_tokens(text: Column, tokenizer: Column, vocabularies: dict[str, bytes]) -> Column:
    """The number of tokens of each text under the tokenizer version named beside it;
    0 for NULL and empty texts, NULL for a version that is not known."""
    @F.pandas_udf("long")
    def counted(texts: pd.Series, versions: pd.Series) -> pd.Series:
        return pd.Series([None if v not in vocabularies
                          else len(_encoding(vocabularies[v]).encode_ordinary(t)) if t else 0
                          for t, v in zip(texts, versions)], dtype="Int64")

    return counted(text, tokenizer)


def _committed(spark: SparkSession, store: str) -> DataFrame:
    """Of each batch the one attempt that counts."""
    return spark.read.schema(_COMMITS).parquet(os.path.join(store, "commits")) \
        .groupBy("batch").agg(F.min("attempt").alias("attempt"))


def create_store(spark: SparkSession, store: str) -> None:
    """An empty store of totals in a new folder."""
    spark.createDataFrame([], _COMMITS).write.parquet(os.path.join(store, "commits"))


def apply_batch(changes: DataFrame, store: str, batch: str, vocabularies: dict[str, bytes]) -> bool:
    """Add one batch of changes (sign, text, source, lang, tokenizer) to the totals.

    Returns False, and counts nothing, when the batch has been committed before.  A NULL
    source, language or version is a group of its own; each row counts, repeated ones
    too; rows with a NULL sign are ignored.
    """
    spark = changes.sparkSession
    if not _committed(spark, store).where(F.col("batch") == batch).isEmpty():
        return False
    attempt = uuid.uuid4().hex
    counted = changes.where("sign is not null").select(
        *KEYS, "sign", count_tokens(F.col("text"), F.col("tokenizer"), vocabularies).alias("tokens"))
    counted.groupBy(*KEYS).agg(F.sum("sign").cast("long").alias("documents"),
                               F.sum(F.col("sign") * F.col("tokens")).cast("long").alias("tokens")) \
        .write.parquet(os.path.join(store, "totals", f"attempt={attempt}"))
    spark.createDataFrame([(batch, attempt)], _COMMITS).coalesce(1) \
        .write.mode("append").parquet(os.path.join(store, "commits"))
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """The current totals: source, lang, tokenizer, documents, tokens.  Groups whose
    documents have all been deleted are gone."""
    committed = _committed(spark, store)
    if committed.isEmpty():
        return spark.createDataFrame([], TOTALS)
    counted = spark.read.schema(f"{TOTALS}, attempt string").parquet(os.path.join(store, "totals"))
    return counted.join(committed, "attempt", "left_semi").groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0")
