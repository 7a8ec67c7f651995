"""Resampling, phrase mining and token files against plain versions of the same."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from encore.llm import packed_ids, phrase_mining, target_sampling, token_files
from encore.session import new_output_dir

# Made-up texts: empty, blank, marks, other scripts, special tokens as text and a long one.
ODD = [None, "", " \n\t", "word", "A b. A B, a b", "Ünï cödé 中文 😀 <|endoftext|> x", "don't'll 'S 12.5", "x y\x0bź",
       "one two three four " * 3000, "nospace" * 3000]


def made_up_texts(count: int) -> list[str | None]:
    rnd = random.Random(8)
    words = ["New", "york", "city", "hall", "of", "the", "a", "Été", "7", "can't"]
    return ODD + ["".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "  ", ". ", "\n", "-"])
                          for _ in range(rnd.randint(0, 60))) for _ in range(count)]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_resampling_matches_a_plain_draw(spark):
    texts = made_up_texts(200)
    target = ["the city hall of New York", None, ""]

    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return len(words), [zlib.crc32(r.encode()) % 10_000 for r in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    held = [runs(t) for t in texts]
    corpus, wanted = Counter(b for _, r in held for b in r), Counter(b for t in target for b in runs(t)[1])
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 10_000)
                                          / ((corpus[b] + 1) * (wanted.total() + 10_000)))) for b in range(10_000)}
    expected = {}
    for key, (_, r) in enumerate(held):
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in r) // len(r) if r else 0
        expected[key] = (len(r), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))))
    fit = sorted((-expected[k][2], k) for k, (n, _) in enumerate(held) if n >= 20)
    ranks = {k: place + 1 for place, (_, k) in enumerate(fit[:len(fit) // 4])}
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, score int")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    scored = target_sampling.score_documents(docs, goal)
    rows = {r.doc_id: r for r in target_sampling.draw(scored).collect()}
    assert {k: (r.n_features, r.weight, r.score) for k, r in rows.items()} == expected
    assert {k: r["rank"] for k, r in rows.items() if r["rank"]} == ranks and len(ranks) > 10
    drawn = target_sampling.resample(docs, goal)
    assert drawn.columns == docs.columns and {r.doc_id for r in drawn.collect()} == set(ranks)


def test_resampling_of_repeated_rows_null_keys_and_nothing(spark):
    text = "some words that are long enough to be drawn at all " * 3
    rows = [(1, text), (1, text), (None, text), (2, text), (3, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = target_sampling.draw(target_sampling.score_documents(docs, docs), percent=100).collect()
    assert sorted((r.doc_id or 0, r["rank"] is not None) for r in found) == [(0, False), (1, True), (1, True), (2, True), (3, True)]
    none = target_sampling.draw(target_sampling.score_documents(docs.limit(0), docs))
    assert none.columns[-1] == "rank" and none.count() == 0


def test_cutoff_with_many_equal_scores(spark):
    scored = spark.createDataFrame([(k, 5 if k % 10 else k) for k in range(3000)], "doc_id long, score long")
    ordered = sorted((-(5 if k % 10 else k), k) for k in range(3000))
    for percent in (1, 25, 60, 100):
        score, key = ordered[percent * 3000 // 100 - 1]
        assert target_sampling.cutoff(scored, percent) == (-score, key)


@pytest.mark.parametrize("share", [0.02, 0.5])
def test_collocations_match_counting_every_phrase(spark, share):
    texts = made_up_texts(300)
    langs = [None if k % 7 == 0 else "en" if k % 3 else "und" for k in range(len(texts))]
    counts: dict[str, Counter] = {}
    for lang, text in zip(langs, texts):
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts.setdefault(lang or "und", Counter()).update(
                    " ".join(words[k:k + size]) for k in range(len(words) - size + 1))
    docs = spark.createDataFrame([*zip(langs, texts)], "lang string, text string")
    found = phrase_mining.frequent_phrases(docs, least=12, share=share)
    assert {(r.lang, r.phrase): r.n for r in found.where("words > 0").collect()} == {
        (lang, p): n for lang, c in counts.items() for p, n in c.items() if n >= 12}
    assert found.where("words > 0").count() == found.where("words > 0").distinct().count()
    expected = []
    for lang, c in counts.items():
        phrases = {tuple(p.split(" ")): n for p, n in c.items() if n >= 12 and " " in p}
        scored = []
        for words, a in phrases.items():
            inside = [n for other, n in phrases.items() if len(other) > len(words)
                      and any(other[k:k + len(words)] == words for k in range(len(other)))]
            if all(100 * n < 80 * a for n in inside):
                score, k = min((2_000_000 * a // (c[" ".join(words[:k])] + c[" ".join(words[k:])]), k)
                               for k in range(1, len(words)))
                scored.append((-score, -a, " ".join(words).encode(), c[" ".join(words[:k])], c[" ".join(words[k:])]))
        n = sum(v for p, v in c.items() if " " not in p)
        expected += [(lang, place + 1, p.decode(), -a, l, r, n, -s) for place, (s, a, p, l, r) in enumerate(sorted(scored)[:20])]
    assert sorted(map(tuple, phrase_mining.collocations(docs, least=12, top=20).collect())) == sorted(expected)


def test_no_phrases_in_no_texts(spark):
    docs = spark.createDataFrame([(None, None), ("en", "")], "lang string, text string")
    assert phrase_mining.collocations(docs).count() == phrase_mining.collocations(docs.limit(0)).count() == 0


def test_packed_numbers_round_trip():
    random_ = np.random.default_rng(1)
    for size in (0, 1, 59, 1023, 1024, 1025, 5000):
        for most in (1, 2, 17, 50_000, 2 ** 32, 2 ** 63):
            values = random_.integers(0, most, size, dtype=np.uint64)
            values[::97] = 2 ** 64 - 1 if size > 100 else 0
            packed = packed_ids.pack(values)
            assert packed_ids.unpack(packed).tolist() == values.tolist()
    small = packed_ids.pack(np.full(6000, 900, dtype=np.uint64))
    assert len(small.words) == 5 * 171 + 147  # six numbers of ten bits in a word, 1024 in a block


def test_token_files_hold_what_the_library_encodes(spark):
    rnd = random.Random(4)
    marks = [*"abcde  \n\t\r'.,;:!?-\"<|>01éÉßİḰ\x0b 中😀", "<|endoftext|>", "<|ENDOFTEXT|>", "'s", " 'll", "Can't"]
    texts = made_up_texts(50) + ["".join(rnd.choices(marks, k=rnd.randint(1, 30))) for _ in range(3000)]
    rows = [(k * 3, t, "x") for k, t in enumerate(texts)] + [(None, "no key", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(5)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = new_output_dir(spark, "test-ids")
    token_files.write_tokens(docs, path, vocabulary, end_id=1)
    found = {r.key: r for r in token_files.read_tokens(spark, path).collect()}
    library, start = Tokenizer.from_file(vocabulary), 0
    assert len(found) == len(rows)
    for key, text, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (found[key].start, np.frombuffer(found[key].ids, "<u4").tolist()) == (start, ids), text
        start += found[key].n_tokens
    empty = new_output_dir(spark, "test-ids")
    token_files.write_tokens(docs.limit(0), empty, vocabulary, end_id=1)
    assert token_files.read_tokens(spark, empty).count() == 0
