"""Drawing documents that resemble a target set of texts, by importance resampling.

Every run of one or two words falls into one of a fixed number of buckets.  A bucket's
gain says how much more of the target than of the corpus it holds, and the mean gain of
a document's runs is its weight.  Noise of the Gumbel kind is added to the weights, so
taking the highest scores is a draw without replacement in which heavier documents are
likelier.  Gains, weights and scores are whole thousandths.

The lowest score that is drawn is found without sorting the scores: a quantile sketch
brackets it, exact counts outside the bracket show whether it lies inside, a wider
bracket follows if not, and only the rows in the bracket are put in order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.word_arrays import byte_classes, lower_ascii, split_words, text_slices
from encore.operators.keys import surrogate_key
from encore.session import materialize

# Words are runs of ASCII letters and digits and of everything beyond ASCII.
WORD_BYTES = byte_classes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: Half widths of the brackets that are tried in turn, as shares of all scores.
BRACKETS = (0.002, 0.02, 0.2, 1.0)


@lru_cache(maxsize=4096)
def _after_bytes(length: int) -> np.ndarray:
    """What a checksum contributes to that of a text longer by ``length`` bytes, for each
    value of each of its four bytes."""
    zeros = bytes(length)
    start = zlib.crc32(zeros)
    bits = [np.uint32(zlib.crc32(zeros, 1 << bit) ^ start) for bit in range(32)]
    table = np.zeros((4, 256), dtype=np.uint32)
    for byte in range(4):
        for bit in range(8):
            step = 1 << bit
            table[byte, step:2 * step] = table[byte, :step] ^ bits[8 * byte + bit]
    return table


def run_buckets(data: np.ndarray, offsets: np.ndarray, max_words: int,
                buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``max_words`` words: the bucket of the run that starts at each
    word, -1 where the text ends before the run does; and where each text's words begin.

    A bucket is the CRC-32 of the words joined by one space, modulo ``buckets``.  The
    checksums of longer runs follow from those of the distinct words.
    """
    words = split_words(lower_ascii(data), offsets, WORD_BYTES)
    codes, distinct = words.encoded()
    spelled = distinct.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    alone = np.array([zlib.crc32(w) for w in spelled], dtype=np.uint32)
    joined = np.array([zlib.crc32(b" " + w) for w in spelled], dtype=np.uint32)
    lengths, which = np.unique([len(w) + 1 for w in spelled], return_inverse=True)
    shifts = np.array([_after_bytes(int(n)) for n in lengths]) if spelled else np.zeros((0, 4, 256), np.uint32)
    sums = alone[codes]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
    whole = np.ones(len(codes), dtype=bool)
    for size in range(1, max_words + 1):
        yield np.where(whole, (sums % np.uint32(buckets)).astype(np.int64), -1), words.bounds
        if size < max_words and len(codes):
            last = np.minimum(np.arange(len(codes)) + size, len(codes) - 1)
            whole = (np.arange(len(codes)) + size < len(codes)) & (text[last] == text)
            added, shift = codes[last], which[codes[last]]
            sums = joined[added] ^ shifts[shift, 0, sums & 255] ^ shifts[shift, 1, sums >> 8 & 255] \
                ^ shifts[shift, 2, sums >> 16 & 255] ^ shifts[shift, 3, sums >> 24]


def bucket_counts(texts: DataFrame, text_col: str = "text", max_words: int = 2, buckets: int = 10_000) -> np.ndarray:
    """How many runs of all texts fall into each bucket.  Each task adds up its own; what
    reaches the driver is one number a bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                for found, _ in run_buckets(data, offsets, max_words, buckets):
                    total += np.bincount(found[found >= 0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    rows = texts.select(F.col(text_col).alias("text")).mapInArrow(counted, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, dtype=np.int64)
    for row in rows:
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target than in
    the corpus, rounded down; one run more is counted in every bucket."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * in_corpus / ((s + 1.0) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weight_column(text: Column, gains: np.ndarray, max_words: int = 2) -> Column:
    """Of each text: ``n_words``, ``n_features`` (its runs) and ``weight``, the mean gain of
    the runs rounded down.  Texts without words, empty and NULL ones have weight 0."""
    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weighed(texts: pa.Array) -> pa.Array:
        n_words, n_runs, sums = (np.zeros(len(texts), dtype=np.int64) for _ in range(3))
        padded = np.append(gains, 0)  # the last is that of bucket -1
        for first, data, offsets in text_slices(texts):
            here = slice(first, first + len(offsets) - 1)
            for found, bounds in run_buckets(data, offsets, max_words, len(gains)):
                for total, each in ((n_runs, found >= 0), (sums, padded[found])):
                    total[here] += np.diff(np.append(0, np.cumsum(each))[bounds])
                n_words[here] = np.diff(bounds)
        mean = sums // np.maximum(n_runs, 1)
        return pa.StructArray.from_arrays([pa.array(a) for a in (n_words, n_runs, mean)],
                                          ["n_words", "n_features", "weight"])

    return weighed(text)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the key and the seed."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def score_documents(docs: DataFrame, target: DataFrame, key_col: str = "doc_id", text_col: str = "text",
                    max_words: int = 2, buckets: int = 10_000, seed: int = 7) -> DataFrame:
    """(key_col, n_words, n_features, weight, score) of every document; ``target`` holds
    the texts to resemble in a column of the same name.  A NULL key has no score."""
    gains = bucket_gains(bucket_counts(docs, text_col, max_words, buckets),
                         bucket_counts(target, text_col, max_words, buckets))
    weighed = docs.select(F.col(key_col), weight_column(F.col(text_col), gains, max_words).alias("w"))
    return materialize(weighed.select(key_col, "w.*"), "target-weights") \
        .withColumn("score", F.col("weight") + noise(F.col(key_col), seed))


def cutoff(scored: DataFrame, percent: int, key_col: str = "doc_id") -> tuple[int, object] | None:
    """Score and key of the last row that is drawn when ``percent`` of the rows are, the
    highest scores first and smaller keys first among equal ones; None if none is."""
    share = percent / 100
    levels = [min(1.0, max(0.0, 1 - share + side * width)) for width in BRACKETS for side in (-1, 1)]
    n, points = scored.agg(F.count("*"), F.percentile_approx("score", levels, 10_000)).first()
    wanted = percent * n // 100
    if not wanted:
        return None
    for low, high in zip(points[::2], points[1::2]):
        above, inside = scored.agg(F.count_if(F.col("score") > high),
                                   F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            break
    bracket = scored.where(F.col("score").between(low, high)).select("score", F.col(key_col).alias("key"),
                                                                     (-F.col("score")).alias("down"))
    ordered = surrogate_key(bracket, "place", ["down", "key"], bucket=F.col("down"))
    last = ordered.where(F.col("place") == wanted - above).first()
    return last.score, last.key


def draw(scored: DataFrame, percent: int = 25, min_words: int = 20, key_col: str = "doc_id") -> DataFrame:
    """The rows of :func:`score_documents` with their ``rank`` in the draw, NULL if undrawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn, rounded down.
    A row whose key is NULL is never drawn; rows with equal keys and texts are drawn together.
    """
    fit = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    last = cutoff(scored.where(fit), percent, key_col)
    if last is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    taken = F.coalesce(fit & ((F.col("score") > last[0]) | ((F.col("score") == last[0]) & (F.col(key_col) <= F.lit(last[1])))),
                       F.lit(False))
    ranked = surrogate_key(scored.where(taken).withColumn("_down", -F.col("score")), "rank", ["_down", key_col],
                           bucket=F.col("_down")).drop("_down")
    return ranked.unionByName(scored.where(~taken).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, key_col: str = "doc_id",
             text_col: str = "text", seed: int = 7) -> DataFrame:
    """The drawn documents with all their columns."""
    drawn = draw(score_documents(docs, target, key_col, text_col, seed=seed), percent, min_words, key_col)
    return docs.join(drawn.where("rank is not null").select(key_col).distinct(), key_col, "left_semi").select(docs.columns)
