"""Corpus jobs over a folder of landed tables: documents, pages, labels, benchmark.

Each takes (spark, folder) and returns its result for the whole table.  The operators
in the other modules hold the work; these functions read, call and select.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (licence_rules, main_text, phrase_mining, piece_tokens, quality_votes, simhash, target_sampling,
                        template_leaks, token_files, toxicity, url_templates, warc)
from encore.session import new_output_dir
from encore.sources.raw import read_table

TOXIC_FROM = 0.3
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page with its length in characters."""
    pages = read_table(spark, root, "pages", ["page_id", "url", "html"])
    costs = main_text.learn_costs(pages)
    return pages.select("page_id", "url", main_text.main_text_column(F.col("html"), costs).alias("text")) \
        .withColumn("n_chars", F.char_length("text").cast("long"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every document, whether it fails the base rules, and whether it is kept."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return quality_votes.judge(docs, {"doc_id": F.col("doc_id")}).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "good_probability")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's url."""
    return url_templates.judge(read_table(spark, root, "pages", ["page_id", "url"]), URL_RULES)


def held_out_of_training(doc_id: Column) -> Column:
    """One document in four, by a checksum of its id, is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit_document_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fit on the labelled documents that are not held out.  The labels to learn from are
    picked first, and only their documents' texts are fetched."""
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("label")) \
        .where(~held_out_of_training(F.col("doc_id")))
    picked = toxicity.pick_labels(known, "doc_id")
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    return toxicity.fit(rows.select(F.col("doc_id").alias("key"), "text", "label"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    model = fit_document_toxicity(docs, read_table(spark, root, "labels", ["doc_id", "toxic"]))
    return toxicity.score(docs, model).select(
        "row.doc_id", held_out_of_training(F.col("row.doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold a benchmark passage, with the item and the passage's length."""
    return template_leaks.find_leaks(read_table(spark, root, "documents", ["doc_id", "text"]),
                                     read_table(spark, root, "benchmark", ["item_id", "text"]))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to piece ids and decoded again, as counts and digests."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return piece_tokens.encode_documents(docs, piece_tokens.read_model()).select(
        "row.doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document and the smallest id in its group of near duplicates."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents", ["doc_id", "text"]), shingle=3, max_bits=3)
    return groups.select("doc_id", simhash.fingerprint_hex(F.col("fp")).alias("fingerprint"), "component_id")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """One row per licence notice in a document, with its place in the text."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return docs.select("doc_id", F.explode(licence_rules.licences_column(F.col("text"))).alias("notice")) \
        .select("doc_id", "notice.*")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back and describe each capture."""
    path = new_output_dir(spark, "archive")
    warc.write_pages(read_table(spark, root, "pages", ["page_id", "url", "html"]), path)
    records = new_output_dir(spark, "archive-records")
    warc.read_records(spark, path, with_payload=False).write.parquet(records)
    return warc.captures(spark.read.parquet(records)).select(
        _page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        _page_of("refers_to").alias("refers_to"), F.col("target_uri").alias("url"))


def _page_of(record_id: str) -> Column:
    """The page's key in a record id such as urn:capture:17:response."""
    return F.nullif(F.get(F.split(record_id, ":"), F.lit(2)), F.lit("")).cast("long")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark, and its rank among the quarter drawn by it."""
    scored = target_sampling.score_documents(read_table(spark, root, "documents", ["doc_id", "text"]),
                                             read_table(spark, root, "benchmark", ["text"]))
    return target_sampling.draw(scored, percent=25).select("doc_id", "n_features", "weight", "score", "rank")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words keep together most."""
    return phrase_mining.collocations(read_table(spark, root, "documents", ["lang", "text"]))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to binary files, and describe what they hold."""
    path = new_output_dir(spark, "token-ids")
    token_files.write_tokens(read_table(spark, root, "documents", ["doc_id", "text"]), path,
                             os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return token_files.read_tokens(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
