"""Benchmark leaks in a corpus, re-parameterised ones included.

Texts are reduced to templates: numbers, names and units become typed slots, other
words are compared in lower case.  Windows of template words and of the words themselves
are joined by hash between the benchmark and the corpus, and windows of either kind that
lie equally far apart in both texts form a passage.  Passages that are long enough are then compared word by word: one counts
when a long enough stretch of it has its slots filled consistently, that is, each value in a
benchmark's slot is always replaced by the same value.  "Ann has 3 apples" asked again as
"Bob has 7 apples" is found.  Items too short for a window are found where they stand whole.

The corpus is not shuffled while the benchmark's windows are few: they are counted first,
broadcast below a bound, and joined by shuffle above it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import materialize

# Numbers with their separators; capitalised words after a word or comma of the same sentence;
# units after a number.
NUMBER = r"[0-9]+(?:[.,:/][0-9]+)*"
NAME = r"\p{Lu}(?<=[^.!?\s] \p{Lu})\p{Ll}[\p{L}\p{M}]*"
UNITS = """
    mm cm m km inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers
    mg g kg gram grams kilogram kilograms ounce ounces pound pounds ton tons ml l liter liters litre litres
    gallon gallons second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros percent degree degrees kmh mph watt watts volt volts joule joules
""".split()
NUMBER_SLOT, NAME_SLOT, UNIT_SLOT = "0", "1", "2"  # all other digits are gone from a template
_BETWEEN = r"[^\p{L}\p{M}0-9]+"
_IN_NUMBER = "ꞏ"  # a letter that stands for the separators within a number
MAX_BROADCAST_WINDOWS = 2_000_000


def _split(text: Column) -> Column:
    return F.split(F.lower(F.regexp_replace(text, f"^{_BETWEEN}", "")), _BETWEEN)


def template_words(text: Column) -> Column:
    """The words of a text's template in order."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), NUMBER, f" {NUMBER_SLOT} ")
    text = F.regexp_replace(text, rf"{NUMBER_SLOT} +(?:{'|'.join(UNITS)})\b", f"{NUMBER_SLOT} {UNIT_SLOT}")
    return _split(F.regexp_replace(text, NAME, NAME_SLOT))


def plain_words(text: Column) -> Column:
    """The words of the text itself, one for each of :func:`template_words`."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), NUMBER, " $0 ")
    return _split(F.regexp_replace(text, "(?<=[0-9])[.,:/](?=[0-9])", _IN_NUMBER))


def _join_at(width: int) -> Callable[[Column], Column]:
    return lambda i: F.xxhash64(F.get("hashes", i), F.get("hashes", i + width))


def _windows(texts: DataFrame, id_name: str, words: Column, window: int) -> DataFrame:
    """(id, at, key) for each window of ``window`` words, a power of two.

    Word hashes are combined in pairs, pairs in fours and so on.  The one-row
    generators keep each level from being computed again for every window.
    """
    level = texts.select(id_name, F.inline(F.array(F.struct(words.alias("words"))))).where(F.size("words") >= window) \
        .select(id_name, F.inline(F.array(F.struct(F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")))))
    width = 1
    while width < window:
        pairs = F.transform(F.sequence(F.lit(0), F.size("hashes") - (width + 1)),
                            _join_at(width))
        width *= 2
        level = level.select(id_name, F.posexplode(pairs).alias("at", "key") if width == window
                             else F.inline(F.array(F.struct(pairs.alias("hashes")))))
    return level if window > 1 else level.select(id_name, F.posexplode("hashes").alias("at", "key"))


def _slots_in(words: Column) -> Column:
    return F.size(F.filter(words, lambda w: w.isin(NUMBER_SLOT, NAME_SLOT, UNIT_SLOT)))


def _shared_windows(texts: DataFrame, known: DataFrame, words: Callable[[Column], Column], window: int) -> DataFrame:
    """(id, item, shift, item_at) of each window of the texts that is a known one."""
    if known.count() <= MAX_BROADCAST_WINDOWS:
        known = F.broadcast(known)
    return _windows(texts, "id", words(F.col("text")), window).join(known, "key") \
        .select("id", "item", (F.col("at") - F.col("item_at")).alias("shift"), "item_at")


def _mark(place: Column) -> Column:
    """= for the benchmark's own word, ~ for another one in the same slot, . for any other."""
    return F.when(place["a"] == place["b"], "=").when(place["t"] == place["d"], "~").otherwise(".")


def _consistent_parts(places: Column, marks: Column) -> Column:
    """The marks of each longest stretch in which a benchmark value always stands for one value.

    A stretch may not hold two neighbouring uses of a value that are replaced differently."""
    slots = F.array_sort(F.filter(
        F.transform(places, lambda p, i: F.struct(p["a"].alias("a"), i.alias("at"), p["b"].alias("b"),
                                                  (p["t"].isin(NUMBER_SLOT, NAME_SLOT, UNIT_SLOT) & (_mark(p) != ".")).alias("slot"))),
        lambda p: p["slot"]))
    pairs = F.arrays_zip(slots.alias("one"), F.slice(slots, 2, F.greatest(F.size(slots), F.lit(1))).alias("next"))
    conflicts = F.array_sort(F.transform(
        F.filter(pairs, lambda p: (p["one"]["a"] == p["next"]["a"]) & (p["one"]["b"] != p["next"]["b"])),
        lambda p: F.struct(p["next"]["at"].alias("end"), (p["one"]["at"] + 1).alias("start"))))
    return F.aggregate(
        conflicts, F.struct(F.lit(0).alias("start"), F.lit("").alias("parts")),
        lambda done, c: F.struct(F.greatest(done["start"], c["start"]).alias("start"), F.concat(
            done["parts"], F.substring(marks, done["start"] + 1, c["end"] - done["start"]), F.lit(" ")).alias("parts")),
        lambda done: F.split(F.concat(done["parts"], F.substring(marks, done["start"] + 1, F.length(marks))), " "))


def _short_items(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """(id, name, words, exact) of the items of fewer than ``window`` words that a text holds whole.

    The first and the last words of an item, as many as the largest power of two that it
    has, cover it, and both must stand in the text as far apart."""
    short = items.select("item", "name", F.filter("plain", lambda w: w != "").alias("plain")) \
        .withColumn("n", F.size("plain")).where(F.col("n").between(1, window - 1))
    found = texts.sparkSession.createDataFrame([], texts.select("id").schema).join(
        items.select("name").limit(0)).select("id", "name", F.lit(0).alias("words"), F.lit(True).alias("exact"))
    for width in [w for w in (1 << k for k in range(window.bit_length())) if w < window]:
        some = short.where(F.col("n").between(width, 2 * width - 1))
        if some.isEmpty():
            continue
        ends = _windows(some, "item", F.col("plain"), width).join(some.select("item", "n"), "item") \
            .where((F.col("at") == 0) | (F.col("at") == F.col("n") - width))
        shared = _shared_windows(texts, ends.select("item", F.col("at").alias("item_at"), "key"), plain_words, width)
        whole = shared.groupBy("id", "item", "shift").agg(F.count_distinct("item_at").alias("ends")) \
            .join(some, "item").where(F.col("ends") == F.when(F.col("n") == width, 1).otherwise(2))
        found = found.unionByName(whole.select("id", "name", F.col("n").alias("words"), F.lit(True).alias("exact")))
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", window: int = 8, max_slots: int = 4,
               min_words: int = 13) -> DataFrame:
    """Rows (id, item id, words, exact): the benchmark items that each document holds.

    ``exact`` says whether a passage has the benchmark's own words, upper and lower case
    aside, and ``words`` is the length of the longest such passage, or without one of the
    longest with other values.  A passage needs
    ``min_words`` words, or all but one of a shorter item, and at least ``window``;
    items with fewer words than that must stand in the document whole, word for word.
    Windows with more than ``max_slots`` slots say little as templates: they are searched only
    for items that have no others, and else count beside another window that the document shares.
    NULL and empty texts hold nothing, repeated rows count once, several texts of one item
    id are all looked for, and rows with a NULL id are not reported.
    """
    items = benchmark.select(F.col(item_col).alias("name"), F.col(item_text_col).alias("text")) \
        .where("name is not null and text is not null").distinct()
    items = materialize(items.select(F.xxhash64("name", "text").alias("item"), "name", template_words(F.col("text")).alias("template"),
                                     plain_words(F.col("text")).alias("plain")), "benchmark-items")
    slots = _slots_in(F.slice("template", F.col("at") + 1, window))
    templates = materialize(_windows(items, "item", F.col("template"), window).join(items, "item")
                            .select("item", F.col("at").alias("item_at"), "key", slots.alias("slots")), "benchmark-template")
    plain = materialize(_windows(items, "item", F.col("plain"), window)
                        .select("item", F.col("at").alias("item_at"), "key"), "benchmark-plain")
    limits = templates.groupBy("item").agg(F.greatest(F.lit(max_slots), F.min("slots")).alias("limit"))
    telling = (F.col("slots") <= F.col("limit")) & (F.col("slots") < window)
    templates = templates.join(limits, "item").withColumn("telling", telling)
    needed = F.greatest(F.lit(1), F.least(F.lit(min_words), F.size("template") - 1) - (window - 1))
    short = items
    items = items.join(templates.groupBy("item").agg(F.count_if(~F.col("telling")).alias("vague")), "item") \
        .select("item", "name", "template", "plain", "vague", needed.alias("needed"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    # A window without slots is the same in both forms and needs no second search.
    shared = _shared_windows(texts, plain, plain_words, window).unionByName(_shared_windows(
        texts, templates.where("telling and slots > 0").select("item", "item_at", "key"), template_words, window))
    found = materialize(shared.groupBy("id", "item", "shift").agg(F.count_distinct("item_at").alias("windows"))
                        .join(items.select("item", "needed", "vague"), "item")
                        .where("windows >= needed - vague").select("id", "item", "shift"), "leak-passages")
    # Only the documents with such a passage are looked at again, word by word.
    suspects = texts.join(found.select("id").distinct(), "id", "left_semi") \
        .select("id", plain_words(F.col("text")).alias("doc_plain"), template_words(F.col("text")).alias("doc_template"))
    first, length = F.greatest(F.lit(0), -F.col("shift")).cast("int"), F.size("plain")
    there = (first + F.col("shift") + 1).cast("int")
    compared = suspects.join(found, "id").join(items, "item").select("id", "name", "needed", F.arrays_zip(
        F.slice("plain", first + 1, length).alias("a"), F.slice("doc_plain", there, length - first).alias("b"),
        F.slice("template", first + 1, length).alias("t"), F.slice("doc_template", there, length - first).alias("d"))
        .alias("places")).withColumn("marks", F.array_join(F.transform("places", _mark), ""))
    # From the first to the last window of which all words are shared.
    shares = f"[=~]{{{window}}}"
    passages = compared.where(F.regexp_count("marks", F.lit(f"(?={shares})")) >= F.col("needed")) \
        .withColumns({"before": F.length(F.regexp_extract("marks", f"^(.*?){shares}", 1)),
                      "passage": F.regexp_extract("marks", f"(?={shares}).*(?<={shares})", 0)})
    parts = passages.select("id", "name", "needed", F.explode(_consistent_parts(
        F.slice("places", F.col("before") + 1, F.length("passage")), F.col("passage"))).alias("part")) \
        .where(F.regexp_count("part", F.lit(f"(?={shares})")) >= F.col("needed")) \
        .select("id", "name", F.regexp_extract("part", f"(?={shares}).*(?<={shares})", 0).alias("part"))
    return parts.select("id", "name", F.length("part").alias("words"), F.col("part").rlike("^=+$").alias("exact")) \
        .unionByName(_short_items(texts, short, window)) \
        .groupBy("id", "name").agg(F.max(F.struct("exact", "words")).alias("best")) \
        .select(F.col("id").alias(id_col), F.col("name").alias(item_col), F.col("best.words").cast("long").alias("words"),
                "best.exact")
