"""Text quality by weak supervision: rules vote, and their votes are weighed.

Each rule says "good", "bad" or nothing about a text.  How often each rule is
right is not known; expectation-maximisation estimates it from how the rules
agree over all texts that pass the base rules.  A text is kept when the probability that it is good,
given its votes, is high enough, so one failed rule alone rejects nothing.

Everything runs as DataFrame expressions.  The corpus is reduced to counts per
combination of votes (at most 3 to the power of the number of rules, whatever the
corpus size), and the estimation works on these counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import materialize

WORD_GAP = r"[\x20\x09-\x0D]+"
_BLANKS = " \t\n\x0b\f\r"


def _share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


def text_statistics(docs: DataFrame, text_col: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """One row of statistics per text, next to the expressions in ``keep``.

    Words are split at ASCII white space.  ``n_repeat_words`` counts the words
    inside 3-word windows that occur at least twice in the text; ``n_dup_lines``
    the lines with a word that equal an earlier line.  NULL counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(*[c.alias(k) for k, c in (keep or {}).items()],
                       F.filter(F.split(text, WORD_GAP), lambda w: w != "").alias("words"),
                       F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_BLANKS)) != "").alias("lines"),
                       F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                       F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
                       F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\p{N}\s]")).cast("long").alias("n_marks"),
                       F.regexp_count(text, F.lit(r"[.!?](?!\S)")).cast("long").alias("n_ends"))
    kept = list(keep or {})
    passed = [*kept, "n_symbols", "n_upper", "n_marks", "n_ends"]
    # Each window as (hash, position); equal windows are neighbours once sorted.
    last = F.size("words") - 2
    windows = F.when(last > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
        lambda i: F.struct(F.xxhash64(F.element_at("words", i), F.element_at("words", i + 1),
                                      F.element_at("words", i + 2)).alias("h"), i.alias("at"))))
    counted = base.select(*passed,
                          F.size("words").cast("long").alias("n_words"),
                          F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                          F.size("lines").cast("long").alias("n_lines"),
                          (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                          F.sort_array(windows).alias("windows"))
    passed += ["n_words", "word_chars", "n_lines", "n_dup_lines"]
    # Walk over the sorted windows and keep the positions of those with an equal neighbour.
    repeated = counted.select(*passed, F.sort_array(F.transform(
        F.filter(F.col("windows"), lambda w, i: (w["h"] == F.get("windows", i - 1)["h"])
                 | (w["h"] == F.get("windows", i + 1)["h"])), lambda w: w["at"])).alias("repeats"))
    # Windows cover three words each; overlapping ones share words.
    covered = F.aggregate(F.col("repeats"), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("at")),
                          lambda s, at: F.struct((s["n"] + F.least(F.lit(3), at - s["at"])).alias("n"), at.alias("at")),
                          lambda s: s["n"].cast("long"))
    return repeated.select(*passed, F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"))


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Texts that are rejected before any vote: too short, or mostly repetition."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes() -> dict[str, Column]:
    """The rules over the columns of :func:`text_statistics`: 1 good, -1 bad, 0 no vote."""
    words, chars = F.col("n_words"), F.col("word_chars")
    symbols, upper = _share(F.col("n_symbols"), words), _share(F.col("n_upper"), chars)
    marks = _share(F.col("n_marks"), words)
    repeats, same_lines = _share(F.col("n_repeat_words"), words), _share(F.col("n_dup_lines"), F.col("n_lines"))
    length, sentence = _share(chars, words), _share(words, F.col("n_ends"))
    return {
        "symbols": _vote(symbols > 0.15, symbols < 0.05),
        "capitals": _vote(upper > 0.3, upper < 0.1),
        "marks": _vote(marks > 0.6, marks < 0.35),
        "repetition": _vote(repeats > 0.2, repeats < 0.05),
        "same_lines": _vote(same_lines > 0.3, (same_lines == 0) & (F.col("n_lines") > 2)),
        "word_length": _vote((length < 2.5) | (length > 14), (length > 3.5) & (length < 10)),
        "sentences": _vote((sentence > 60) | (sentence < 1.5), (sentence > 3) & (sentence < 40)),
    }


# How a rule is taken to vote before any text is seen: shares of good, no and bad votes.
_USUAL = {True: {1: 0.8, 0: 0.15, -1: 0.05}, False: {1: 0.3, 0: 0.3, -1: 0.4}}


@dataclass(frozen=True)
class VoteModel:
    """The share of good texts, and how each rule votes on good and on bad ones."""

    good_share: float
    on_good: tuple[dict[int, float], ...]
    on_bad: tuple[dict[int, float], ...]

    def accuracy(self, rule: int) -> float:
        """How often the rule's votes are right."""
        good, bad, share = self.on_good[rule], self.on_bad[rule], self.good_share
        right = share * good[1] + (1 - share) * bad[-1]
        return right / (right + share * good[-1] + (1 - share) * bad[1])

    def logit(self, cast: Sequence[int]) -> float:
        """The log odds that a text with these votes is good."""
        return math.log(self.good_share / (1 - self.good_share)) + sum(
            math.log(good[v] / bad[v]) for good, bad, v in zip(self.on_good, self.on_bad, cast))

    def probability(self, cast: Sequence[Column]) -> Column:
        """The probability that a text with these votes is good."""
        logit = F.lit(self.logit([0] * len(cast)))
        for good, bad, vote in zip(self.on_good, self.on_bad, cast):
            none = math.log(good[0] / bad[0])
            logit = logit + F.when(vote == 1, math.log(good[1] / bad[1]) - none) \
                .when(vote == -1, math.log(good[-1] / bad[-1]) - none).otherwise(0.0)
        return 1 / (1 + F.exp(-logit))


def fit_votes(stats: DataFrame, rules: dict[str, Column] | None = None, steps: int = 100,
              weight: float = 20.0) -> VoteModel:
    """Estimate how the rules vote on good and on bad texts, over all rows of ``stats``.

    The usual votes count as much as ``weight`` texts of each kind.  That settles which
    of the two kinds is "good", and gives an empty corpus a model too.
    """
    rules = rules or votes()
    counts = stats.groupBy(*[c.alias(f"vote{k}") for k, c in enumerate(rules.values())]).count().collect()
    start = {kind: tuple(dict(_USUAL[kind]) for _ in rules) for kind in (True, False)}
    model = VoteModel(0.8, start[True], start[False])
    for _ in range(steps):
        seen = {kind: [{v: weight * share for v, share in _USUAL[kind].items()} for _ in rules] for kind in start}
        good, texts = 0.8 * weight, weight
        for *cast, n in counts:
            p = 1 / (1 + math.exp(-model.logit(cast)))
            good, texts = good + p * n, texts + n
            for rule, vote in enumerate(cast):
                seen[True][rule][vote] += p * n
                seen[False][rule][vote] += (1 - p) * n
        shares = {kind: tuple({v: n / sum(row.values()) for v, n in row.items()} for row in table)
                  for kind, table in seen.items()}
        model = VoteModel(good / texts, shares[True], shares[False])
    return model


def judge(docs: DataFrame, carry: dict[str, Column], text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per text: the columns in ``carry``, its statistics, base_failed,
    good_probability and kept.

    The statistics are stored once, since all votes are counted before any is weighed.
    """
    stats = materialize(text_statistics(docs, text_col, carry), "quality-statistics")
    failed = base_failed(F.col("n_words"), F.col("n_repeat_words"))
    good = fit_votes(stats.where(~failed)).probability(list(votes().values()))
    return stats.withColumns({"base_failed": failed,
                              "good_probability": good}) \
        .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= threshold))


def keep_good(docs: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is kept, with all their columns."""
    return judge(docs, {"row": F.struct("*")}, text_col, threshold).where("kept").select("row.*")
