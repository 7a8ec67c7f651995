"""Near duplicates by SimHash fingerprints and ball hashing.

A fingerprint has 64 bits; a bit is set when more than half of the text's
shingle hashes set it.  Texts are linked when their fingerprints differ in at
most ``max_bits`` bits, and linked texts form groups.

Two fingerprints at most three bits apart meet in the middle.  The 64 bits are
cut into blocks; when one block that holds a differing bit is masked, at most
two differing bits remain, so the variants within one bit of each (half the
radius, rounded down) share a value.  Each distinct fingerprint therefore emits,
per masked block, itself and its one-bit variants; the variants are shuffled,
and colliding pairs are verified on their full fingerprints.  Every pair is
taken at one agreed meeting point only, so it comes out once however often it
collides.  Equal fingerprints are collapsed first: copies never form pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.operators.graph import connected_components
from encore.session import materialize

_SPACE = b" \t\n\x0b\f\r"
_BLOCK_BYTES = 1 << 22
# For each byte value, which of its eight bits are set, lowest bit first.
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_LANES = np.arange(8) * 256


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, a few megabytes of text at a time."""
    start = 0
    while start < len(text):
        end = start + _BLOCK_BYTES
        while end < len(text) and text[end] not in _SPACE:
            end += 1
        yield text[start:end].split()
        start = end


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The unsigned 64-bit fingerprint of one text; 0 for a text without words.

    ASCII letters are lower-cased, words are split at ASCII white space, and
    every run of ``shingle`` words (repeats included) is hashed with XXH64.  A
    text with fewer words is hashed as one shingle.
    """
    counts = np.zeros(64, dtype=np.int64)
    total = 0
    tail: list[bytes] = []
    for words in _word_blocks((text or "").encode("utf-8", "replace").lower()):
        words = tail + words
        runs = zip(*(words[k:] for k in range(shingle)))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(seed)), dtype="<u8")
        lanes = hashes.view(np.uint8).reshape(-1, 8) + _LANES
        counts += (np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ _BITS).ravel()
        total += len(hashes)
        tail = words[max(0, len(words) - shingle + 1):]
    if not total and tail:
        return xxhash.xxh64_intdigest(b" ".join(tail), seed)
    return sum(1 << k for k in np.flatnonzero(2 * counts > total).tolist())


def fingerprint_column(text: Column, shingle: int = 3, seed: int = 42) -> Column:
    """:func:`fingerprint` of a text column, as a signed 64-bit value."""
    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(t, shingle, seed) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(prints.view(np.int64))

    return signed(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _masks(blocks: int) -> list[tuple[int, int]]:
    """(bits kept, mark placed in the masked bits) for each masked block."""
    width = 64 // blocks
    return [(_signed(((1 << 64) - 1) ^ (((1 << width) - 1) << (k * width))), _signed((k + 1) << (k * width)))
            for k in range(blocks)]


def close_pairs(prints: DataFrame, max_bits: int = 3, blocks: int = 4) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct values in column ``fp`` that differ
    in at most ``max_bits`` (0 to 3) bits.  Each pair comes once.

    More ``blocks`` mean more variants per value but fewer chance collisions;
    four keep these rare up to billions of distinct values.
    """
    if not 0 <= max_bits <= 3 or 64 % blocks or blocks < 2:
        raise ValueError("max_bits must be 0 to 3, and blocks must divide 64")
    masks = _masks(blocks)
    # Each way to make a variant: the bits kept, the one flipped (or none), and the mark.
    ways = F.array(*[F.struct(F.lit(keep).alias("keep"), F.lit(_signed(flip)).alias("flip"), F.lit(mark).alias("mark"))
                     for keep, mark in masks
                     for flip in [0] + [1 << k for k in range(64) if (keep >> k) & 1]])
    spread = prints.select("fp").distinct().select("fp", F.explode(ways).alias("way")).select("fp", F.col("fp").bitwiseAND(
        F.col("way.keep")).bitwiseXOR(F.col("way.flip")).bitwiseOR(F.col("way.mark")).alias("meet"))
    a = spread.select("meet", F.col("fp").alias("a"))
    b = spread.select("meet", F.col("fp").alias("b"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    point = None
    for keep, mark in reversed(masks):
        rest = differ.bitwiseAND(F.lit(keep))
        lowest = rest.bitwiseAND(F.bitwise_not(rest - F.lit(1)))
        here = F.when(F.bit_count(rest) == 2, lowest).otherwise(F.lit(0).cast("long")) \
            .bitwiseXOR(F.col("a").bitwiseAND(F.lit(keep))).bitwiseOR(F.lit(mark))
        point = here if point is None else F.when(F.bit_count(rest) <= 2, here).otherwise(point)
    # The planner takes the variants to be as few as the fingerprints, and would broadcast them.
    return a.hint("merge").join(b, "meet").where((F.col("a") < F.col("b")) & (F.bit_count(differ) <= max_bits)
                                   & (F.col("meet") == point)).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 3, seed: int = 42) -> DataFrame:
    """One row (id, fp, component_id) per document.

    ``component_id`` is the smallest id that can be reached over links, the
    document's own id included.  NULL, empty and blank texts have fingerprint
    zero and are linked like any other.  A repeated row comes out again; a NULL
    id stays NULL but its document still links others.
    """
    prints = materialize(docs.select(F.col(id_col).alias("id"),
                                     fingerprint_column(F.col(text_col), shingle, seed).alias("fp")), "simhash")
    first = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    groups = connected_components(close_pairs(prints, max_bits), "a", "b") \
        .select(F.col("node").alias("fp"), "component")
    named = first.join(groups, "fp", "left").select("fp", "first_id", F.coalesce("component", "fp").alias("component"))
    named = materialize(named, "simhash-groups")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(smallest, "component").select("fp", "component_id"), "fp") \
        .select(F.col("id").alias(id_col), "fp", "component_id")


def fingerprint_hex(fp: Column) -> Column:
    """A signed 64-bit fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fp)), 16, "0")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group: the one with the smallest id, once, with all
    its columns.  Documents without an id cannot be named as anyone's copy and
    all stay."""
    named = docs.where(F.col(id_col).isNotNull())
    first = near_duplicates(named, id_col, text_col, shingle, max_bits) \
        .select(F.col("component_id").alias(id_col)).distinct()
    return named.join(first, id_col, "left_semi").dropDuplicates([id_col]) \
        .unionByName(docs.where(F.col(id_col).isNull()))
