"""Toxicity scores from boosted trees over a few dense text features.

The features are rates, so long and short texts compare: the density of two
lexicons, insults near a second-person pronoun, capitals, exclamation marks,
punctuation and obfuscated words.  One lexicon is fixed; the other holds the words
that labelled texts show to be typical of toxic ones, in any language.  Trees are
boosted on labelled texts, and their margins are calibrated on labelled texts that
the trees did not see.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import materialize

# Insults and slurs aimed at a person, in the languages of the corpus; word stems end in *.
INSULTS = """
    idiot* moron* stupid* dumb dumbass loser* scum trash garbage pathetic worthless disgusting clown* jerk*
    fool* imbecile* retard* pig swine filth* vermin ugly creep* coward* liar* parasite* bastard* asshole* bitch*
    crap shit* fuck* damn bullshit hate kill
    dumm* trottel* arschloch* depp* versager* abschaum widerlich* wertlos* hurensohn* scheiss* scheiß* drecksack*
    stupide* connard* salaud* merde putain ordure* minable* débile* crétin* abruti* imbécile*
    estúpid* imbécil* basura escoria patétic* asqueros* inútil* mierda puta cabrón* gilipollas payaso*
""".split()
SECOND_PERSON = ["you", "your", "you're", "u", "ur", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "te", "toi", "ton", "ta", "vous", "votre", "tú", "ti", "tus", "usted", "vosotros", "eres"]
NEAR_WORDS = 4
FEATURES = ["insults", "insulted_you", "distinct_insults", "learned_density", "learned_sum", "learned_words",
            "capitals", "exclamations", "punctuation", "obfuscated"]

_WORD = re.compile(r"[^\W\d_]+")
_MASKED = re.compile(r"(?<!\S)[^\W\d_]+[@$*!0-9][@$*!0-9a-z]*[^\W\d_]+(?!\S)")
_UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_MARKS = re.compile(r"[^\w\s]")
_LETTER_FOR = str.maketrans("@$013457!", "asoieasti")


def _matcher(entries: list[str]) -> re.Pattern:
    """The entries as whole words; an entry that ends in * also starts longer words."""
    return re.compile(r"(?<![^\W\d_])(?:" + "|".join(
        re.escape(e.rstrip("*")) + (r"[^\W\d_]{0,4}" if e.endswith("*") else "") for e in entries)
        + r")(?![^\W\d_])")


_INSULT = _matcher(INSULTS)
_YOU = _matcher(SECOND_PERSON)


def features(text: str | None, learned: dict[str, float]) -> list[float]:
    """The dense features of one text, in the order of FEATURES; zeros if empty.
    ``learned`` has the weights of the learned lexicon's words."""
    if not text:
        return [0.0] * len(FEATURES)
    low = text.lower()
    masked = [w for w in _MASKED.findall(low)]
    spelled = [w.translate(_LETTER_FOR) for w in masked]
    hits = [m.span() for m in _INSULT.finditer(low)]
    insults = {low[a:b] for a, b in hits} | {w for w in spelled if _INSULT.fullmatch(w)}
    n_insults = len(hits) + sum(1 for w in spelled if _INSULT.fullmatch(w))
    aimed = 0
    for a, b in hits:
        before, after = low[max(0, a - 80):a].split()[-NEAR_WORDS:], low[b:b + 80].split()[:NEAR_WORDS]
        aimed += bool(_YOU.search(" ".join(before)) or _YOU.search(" ".join(after)))
    typical = [w for w in _WORD.findall(low) if w in learned]
    weight = sum(learned[w] for w in typical)
    chars, words = len(text), text.count(" ") + text.count("\n") + 1
    return [100 * n_insults / words, 100 * aimed / words, float(len(insults)),
            100 * weight / (words + 20), weight, float(len(set(typical))), len(_UPPER.findall(text)) / chars,
            100 * text.count("!") / words, len(_MARKS.findall(text)) / chars, 100 * len(masked) / words]


def features_column(text: Column, *lexicons: dict[str, float], which: Column | None = None) -> Column:
    """:func:`features` of a text column, with the lexicon whose number is in ``which``."""
    @F.pandas_udf("array<double>")
    def dense(texts: pd.Series, numbers: pd.Series) -> pd.Series:
        return pd.Series([np.array(features(t, lexicons[n])) for t, n in zip(texts, numbers)], dtype=object)

    return dense(text, F.lit(0) if which is None else which)


def learn_words(rows: DataFrame) -> tuple[dict[str, float], ...]:
    """Words typical of toxic texts with their weights, from rows (fold 0/1, label, text).

    Returns three lexicons: from fold 0, from fold 1 and from both.  A word's weight
    is the log of how much oftener toxic texts hold it, less one standard error, so
    rare words need a clearer difference.  The words are those of a bounded sample.
    """
    words = rows.select("fold", "label", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))).alias("word"))
    texts = {(r.fold, r.label): r["count"] for r in rows.groupBy("fold", "label").count().collect()}
    lexicons = []
    cases = {f"{'toxic' if label else 'clean'}{fold}": (F.col("fold") == fold) & (F.col("label") == label)
             for fold in (0, 1) for label in (0, 1)}
    counts = materialize(words.groupBy("word").agg(*[F.count_if(c).alias(n) for n, c in cases.items()])
                         .where("toxic0 + toxic1 >= 3"), "toxicity-words")
    for folds in ((0,), (1,), (0, 1)):
        toxic, clean = (sum((F.col(f"{kind}{f}") for f in folds), F.lit(0.5)) for kind in ("toxic", "clean"))
        n_toxic, n_clean = (1 + sum(texts.get((f, label), 0) for f in folds) for label in (1, 0))
        weight = F.log(toxic / n_toxic) - F.log(clean / n_clean) - F.sqrt(1 / toxic + 1 / clean)
        typical = counts.select("word", weight.alias("weight")).where("weight > 1.5").collect()
        lexicons.append({r.word: r.weight for r in typical})
    return tuple(lexicons)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned words, boosted trees and the calibration of their probability.  Without
    labels of both kinds there are no trees, and every text gets the one value."""

    learned: dict[str, float]
    trees: object | None
    bounds: tuple[float, ...] = (0.0,)
    values: tuple[float, ...] = (0.0,)

    def calibrated(self, raw: Column) -> Column:
        """The calibration's level for a raw probability.  A hundredth of the raw
        value is mixed in, which keeps the order of texts on one level."""
        level = F.lit(self.values[0])
        for bound, value in zip(self.bounds[1:], self.values[1:]):
            level = F.when(raw >= bound, value).otherwise(level)
        return 0.99 * level + 0.01 * raw


def pick_labels(labels: DataFrame, key_col: str, max_rows: int = 40_000, seed: int = 7) -> DataFrame:
    """At most about ``max_rows`` of the labels, picked by a hash of their key."""
    labels = materialize(labels, "toxicity-labels")
    count = labels.count()
    if count <= max_rows:
        return labels
    return labels.where(F.pmod(F.xxhash64(key_col, F.lit(seed)), F.lit(1_000_000)) < int(1e6 * max_rows / count))


def fit(labelled: DataFrame, trees: int = 15, depth: int = 3, seed: int = 7) -> ToxicityModel:
    """Fit on rows (key, text, label 0/1), as many as :func:`pick_labels` leaves; rows with
    a NULL label or key are ignored.

    Words are learned in two halves and each text's features come from the half it is
    not in, so the trees see learned words as they will be on new texts; a quarter of the
    texts is kept from the trees for the calibration.
    """
    known = labelled.where("label is not null and key is not null")
    part = F.pmod(F.xxhash64("key", F.lit(seed + 1)), F.lit(8)).cast("int")
    rows = materialize(known.select((part % 2).alias("fold"), (part < 2).alias("calibrate"),
                                    F.col("label").cast("int").alias("label"),
                                    F.coalesce("text", F.lit("")).alias("text")), "toxicity-sample")
    sizes = {(r.calibrate, r.label): r["count"] for r in rows.groupBy("calibrate", "label").count().collect()}
    if not all(sizes.get((part, label)) for part in (True, False) for label in (0, 1)):
        toxic = sum(n for (_, label), n in sizes.items() if label)
        return ToxicityModel({}, None, values=(toxic / max(1, sum(sizes.values())),))
    first, second, both = learn_words(rows)
    dense = features_column(F.col("text"), second, first, which=F.col("fold"))
    points = materialize(rows.select("calibrate", F.col("label").cast("double").alias("label"),
                                     dense.alias("dense")), "toxicity-features") \
        .select("calibrate", "label", array_to_vector("dense").alias("features")).coalesce(4)
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed, stepSize=0.3,
                          minInstancesPerNode=5).fit(points.where("not calibrate"))
    raw = model.transform(points.where("calibrate")).select(vector_to_array("probability")[1].alias("raw"), "label")
    steps = IsotonicRegression(featuresCol="raw").fit(raw)
    return ToxicityModel(both, model, tuple(map(float, steps.boundaries)), tuple(map(float, steps.predictions)))


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``row`` with its ``score`` from 0 to 1.  NULL and
    empty texts are scored as texts whose rates are all zero."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    if model.trees is None:
        return rows.select("row", F.lit(model.values[0]).alias("score"))
    dense = rows.select("row", array_to_vector(features_column(F.col("text"), model.learned)).alias("features"))
    return model.trees.transform(dense) \
        .select("row", model.calibrated(vector_to_array("probability")[1]).alias("score"))
