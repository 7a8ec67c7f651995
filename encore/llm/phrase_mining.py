"""Frequent phrases and collocations of a corpus, mined with the help of a sample.

A sample of the texts proposes phrases that may be frequent.  One pass over all texts
then counts them and their border: every phrase whose first and last words, each with one
word less than the phrase, were proposed.  A phrase can only be frequent when its parts
are, so nothing is missed unless a phrase on the border turns out to be frequent.  Then
another pass counts what contains such phrases, until none is left.

These passes count phrases by a hash, which keeps the shuffle of the many rare phrases
small.  Phrases with equal hashes add up, so none is lost; a last pass counts the frequent
ones by their words.  The tasks know phrases as bits of a filter of fixed size.  A bit set by
another phrase adds a phrase to be counted and never leaves one out, so the counts are
exact however full the filter is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.word_arrays import byte_classes, lower_ascii, split_words, text_slices
from encore.session import materialize

BREAKS = b".,;:!?\n\x0b\x0c\r"  # end a piece; phrases lie within pieces
WORD_BYTES = byte_classes(b" \t" + BREAKS)
_BREAKS = ~byte_classes(BREAKS).astype(bool)
FILTER_BITS = 1 << 26
NO_LANG = "und"
_TAG = np.uint64(15)  # the bits of a phrase's key that do not belong to its hash
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _hashes(texts: pa.Array) -> np.ndarray:
    return pd.util.hash_array(texts.to_numpy(zero_copy_only=False), categorize=False) if len(texts) else np.zeros(0, np.uint64)


def _bits_of(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for each phrase."""
    mixed = (hashes & ~_TAG ^ hashes >> np.uint64(32)) * _STEP
    return mixed >> np.uint64(38), (mixed * _STEP ^ mixed) >> np.uint64(38)


@dataclass(frozen=True)
class PhraseFilter:
    """A set of phrases as bits; it may hold more than was put in, never less."""

    bits: np.ndarray  # of bytes; empty if nothing is in the set

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.bits):
            return np.zeros(len(hashes), dtype=bool)
        first, second = _bits_of(hashes)
        return ((self.bits[first >> np.uint64(3)] >> (first & np.uint64(7)).astype(np.uint8))
                & (self.bits[second >> np.uint64(3)] >> (second & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)

    def __or__(self, other: PhraseFilter) -> PhraseFilter:
        if not len(self.bits) or not len(other.bits):
            return self if len(self.bits) else other
        return PhraseFilter(self.bits | other.bits)


EMPTY = PhraseFilter(np.zeros(0, dtype=np.uint8))


@dataclass(frozen=True)
class Rule:
    """What a pass takes as frequent: the phrases in ``known``, and whatever contains a
    phrase in ``new``."""

    known: PhraseFilter
    new: PhraseFilter = EMPTY


def make_filter(keys: DataFrame) -> PhraseFilter:
    """The filter of phrases with some keys.  What reaches the driver is bounded by its size."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.concatenate(_bits_of(batch.column(0).to_numpy().view(np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array(bits.astype(np.int64))], ["bit"])

    rows = keys.select("key").mapInArrow(places, "bit long").groupBy(F.expr("bit div 64").alias("place")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
    found = rows.toArrow()
    if not found.num_rows:
        return EMPTY
    bits = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bits[found["place"].to_numpy()] = found["bits"].to_numpy()
    return PhraseFilter(bits.view(np.uint8))


@dataclass(frozen=True)
class _Texts:
    """The words of some texts as numbers, ``distinct`` being the words themselves, the
    number of each word's language, and whether the next word follows in the same piece."""

    codes: np.ndarray
    distinct: pa.Array
    lang: np.ndarray
    lang_names: pa.Array
    goes_on: np.ndarray


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[_Texts]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column(1)):
            words = split_words(lower_ascii(data), offsets, WORD_BYTES)
            codes, distinct = words.encoded()
            langs = batch.column(0).slice(first, len(offsets) - 1).dictionary_encode()
            held = np.diff(words.bounds)
            goes_on = np.zeros(len(codes), dtype=bool)
            if len(codes):
                piece = np.cumsum(_BREAKS[data], dtype=np.int32)[words.starts]
                goes_on[:-1] = piece[1:] == piece[:-1]
                goes_on[words.bounds[1:][held > 0] - 1] = False
            yield _Texts(codes, distinct, np.repeat(langs.indices.to_numpy(zero_copy_only=False), held),
                         langs.dictionary, goes_on)


def _follow(texts: _Texts, rules: Sequence[Rule], most: int) -> Iterator[tuple]:
    """For sizes 1, 2, ... ``most``: where the phrases start that the last rule counts, their
    hashes, whether that rule takes them as frequent, and whether no earlier rule counts them."""
    own = _hashes(texts.distinct)[texts.codes]
    hashes = _hashes(texts.lang_names)[texts.lang] if len(own) else own
    parts = [np.ones(len(own), dtype=bool) for _ in rules]  # by rule: where phrases start that it takes as frequent
    new = [np.zeros(len(own), dtype=bool) for _ in rules]
    for size in range(1, most + 1):
        hashes = hashes[:len(own) - size + 1] * _STEP + own[size - 1:]
        counted = parts
        if size > 1:
            follows = texts.goes_on[size - 2:-1]
            counted = [p[:-1] & p[1:] & follows for p in parts]
            new = [n[:-1] | n[1:] for n in new]
        chosen = np.flatnonzero(counted[-1])
        if not len(chosen):
            return
        found, parts = hashes[chosen], []
        for k, rule in enumerate(rules):
            new[k][chosen] |= rule.new.holds(found)
            part = np.zeros(len(hashes), dtype=bool)
            part[chosen] = counted[k][chosen] & (new[k][chosen] | rule.known.holds(found))
            parts.append(part)
        fresh = np.ones(len(chosen), dtype=bool)
        for earlier in counted[:-1]:
            fresh &= ~earlier[chosen]
        yield size, chosen, found, parts[-1][chosen], fresh


def count_keys(docs: DataFrame, rules: Sequence[Rule], sizes: range, least: int) -> DataFrame:
    """(key, n) of the phrases of ``docs`` (lang, text) that the last rule counts, no earlier
    rule did, and whose hash occurs ``least`` times or more.  The lowest bit of a key is set
    if the rule took the phrase as frequent, and the next three are its number of words."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _read(batches):
            for size, _, hashes, known, fresh in _follow(texts, rules, sizes.stop - 1):
                if size in sizes:
                    keys = (hashes & ~_TAG | np.uint64(2 * size) | known)[fresh]
                    numbers, found = pd.factorize(keys)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.bincount(numbers))],
                                                     ["key", "n"])

    return docs.select("lang", "text").mapInArrow(counted, "key long, n long") \
        .groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def count_phrases(docs: DataFrame, known: PhraseFilter, most: int, least: int) -> DataFrame:
    """(lang, phrase, words, n): exact counts of the phrases in a filter that occur ``least``
    times or more, and the number of all words of each language as the phrase '' of no words."""
    def spelled(texts: _Texts) -> Iterator[tuple]:
        yield (texts.lang_names, pa.array([""] * len(texts.lang_names), pa.string()), 0,
               np.bincount(texts.lang, minlength=len(texts.lang_names)))
        at, ids = np.arange(len(texts.codes)), texts.lang.astype(np.int64)
        for size, chosen, _, held, _ in _follow(texts, [Rule(known)], most):
            chosen = chosen[held]
            # Phrases are numbered by the number of their first words and that of their last one.
            ids, found = pd.factorize(ids[np.searchsorted(at, chosen)] * len(texts.distinct) + texts.codes[chosen + size - 1])
            at, where = chosen, np.zeros(len(found), dtype=np.int64)
            where[ids] = chosen
            words = [texts.distinct.take(pa.array(texts.codes[where + k])) for k in range(size)]
            yield (texts.lang_names.take(pa.array(texts.lang[where])),
                   pc.binary_join_element_wise(*words, " ") if size > 1 else words[0], size, np.bincount(ids, minlength=len(found)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _read(batches):
            for lang, phrase, size, n in spelled(texts):
                yield pa.RecordBatch.from_arrays([lang, phrase, pa.array(np.full(len(n), size, dtype=np.int32)), pa.array(n)],
                                                 ["lang", "phrase", "words", "n"])

    return docs.select("lang", "text").mapInArrow(counted, "lang string, phrase string, words int, n long") \
        .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))


def frequent_phrases(docs: DataFrame, least: int = 30, max_words: int = 4, share: float = 0.1, seed: int = 5,
                     lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, phrase, words, n): every phrase of up to ``max_words`` words that occurs
    ``least`` times or more in the texts of a language, with its exact count, and for each
    language the number of all its words, as the phrase '' of no words.

    A-Z count as a-z.  NULL texts are empty; a NULL language is 'und'.  ``share`` is the
    size of the sample; it changes the number of passes, never the result.  ``max_words`` is
    7 at most.
    """
    docs = docs.select(F.coalesce(lang_col, F.lit(NO_LANG)).alias("lang"), F.col(text_col).alias("text"))
    sample = materialize(docs.sample(share, seed=seed), "phrase-sample")
    proposed = EMPTY
    for size in range(1, max_words):
        often = count_keys(sample, [Rule(proposed)], range(size, size + 1), max(2, int(least * share / 2)))
        proposed |= make_filter(often)
    rules, frequent = [Rule(proposed)], EMPTY
    while True:
        often = materialize(count_keys(docs, rules, range(1, max_words + 1), least), "phrase-keys")
        frequent |= make_filter(often)
        failed = often.where(F.expr(f"key & 1 = 0 and (key & 14) < {2 * max_words}"))
        if failed.isEmpty():
            return materialize(count_phrases(docs, frequent, max_words, least), "phrase-counts")
        new = make_filter(failed)
        rules.append(Rule(rules[-1].known | new, rules[-1].new | new))


def collocations(docs: DataFrame, least: int = 30, max_words: int = 4, top: int = 2000, covered: int = 80,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The phrases of each language whose words keep together most.

    A phrase of ``a`` occurrences is cut in two at each place; with ``l`` and ``r``
    occurrences of the parts, two million times a / (l + r) is the cut's score, and the lowest
    score counts.  Phrases that mostly occur within a longer one (``covered`` percent or
    more) are left out.  Returns the ``top`` phrases of each language with the language's
    number of words ``n``; a corpus without frequent phrases gives no rows.
    """
    counts = frequent_phrases(docs, least, max_words, lang_col=lang_col, text_col=text_col)
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    def part(first: str, size: str) -> Column:
        return F.array_join(F.slice("w", F.expr(first), F.expr(size)), " ")

    parts = counts.where("words > 0").select("lang", "phrase", "n")
    cuts = phrases.select("lang", "phrase", "words", "a", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")) \
        .select("lang", "phrase", "a", "k", part("1", "k").alias("left"), part("k + 1", "words - k").alias("right")) \
        .join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"]) \
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = phrases.where("words > 2").select("lang", "words", "a", "w", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")) \
        .select("lang", "a", "w", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("first")) \
        .groupBy("lang", part("first", "size").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left") \
        .where(F.coalesce(100 * F.col("longer").cast("decimal(20, 0)") < covered * F.col("a").cast("decimal(20, 0)"), F.lit(True)))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(counts.where("words = 0").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n",
        F.col("cut.score").alias("score"))
