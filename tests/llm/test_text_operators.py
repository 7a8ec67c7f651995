"""Text operators against brute force, exact round trips and held-out labels."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time
from collections import Counter

import sentencepiece
import xxhash
from pyspark.sql import functions as F

from encore.llm import (jobs, licence_rules, main_text, piece_tokens, quality_votes, simhash, template_leaks,
                        token_rollup, toxicity, url_templates, warc)
from encore.session import new_output_dir

# Made-up texts: empty, blank, one word, repeats, other scripts, marks and a long one.
ODD = [None, "", " \n\t", "word", "a b c a b c a b c", "Ünï cödé 中文 😀 ▁ <s></s>", "x\n\nx\ny\nx", "#$% a|b <c>",
       "one two three four " * 3000, "nospace" * 3000]


def test_piece_codec_equals_the_library():
    model = piece_tokens.read_model()
    codec, library = piece_tokens.PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rnd = random.Random(3)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(300, library.vocab_size())]
    texts = [t or "" for t in ODD] + ["".join(rnd.choices(pieces, k=rnd.randint(1, 9))) for _ in range(3000)] \
        + ["".join(rnd.choices("ab  \n.,'²é中😀▁<>/s0etaoin", k=rnd.randint(0, 40))) for _ in range(3000)]
    for text in texts:
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text, add_eos=True), text[:80]
        assert codec.decode(ids) == library.decode(ids.tolist()), text[:80]


def test_documents_are_encoded_and_decoded_in_spark(spark):
    model = piece_tokens.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    docs = spark.createDataFrame([(k, t, k, "x") for k, t in enumerate(ODD * 30)], "doc_id long, text string, ids int, decoded string")
    rows = piece_tokens.encode_documents(docs, model).select("row.*", F.col("ids").alias("i"), F.col("decoded").alias("d")).collect()
    assert len(rows) == len(ODD) * 30 and all(r.doc_id == r.ids and r.decoded == "x" for r in rows)
    known = {t: library.encode(t or "", add_eos=True) for t in ODD}
    for r in rows:
        ids = known[(ODD * 30)[r.doc_id]]
        assert (r.i, r.d) == (ids, library.decode(ids))
    assert piece_tokens.encode_documents(docs.limit(0), model).count() == 0


def test_text_statistics_match_brute_force(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    for row in quality_votes.text_statistics(docs, keep={"doc_id": F.col("doc_id")}).collect():
        text = ODD[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {p for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for p in (k, k + 1, k + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)), row.doc_id


def test_quality_keeps_columns_and_takes_empty_tables(spark):
    docs = spark.createDataFrame([(1, "plain words in a row. " * 20, "x", 5)],
                                 "doc_id long, text string, kept string, n_words int")
    assert quality_votes.keep_good(docs).columns == docs.columns
    assert quality_votes.keep_good(docs.limit(0)).count() == 0


def test_near_duplicates_match_brute_force(spark):
    rnd = random.Random(11)
    words = [f"w{k}" for k in range(400)]
    texts = list(ODD)
    for _ in range(12):
        base = rnd.choices(words, k=150)
        for _ in range(6):
            copy = list(base)
            copy[rnd.randrange(150)] = rnd.choice(words)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")

    def plain(text):
        found = (text or "").encode().lower().split()
        runs = [b" ".join(found[k:k + 3]) for k in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(prints):
            label[a] = min(label[b] for b, y in enumerate(prints) if (x ^ y).bit_count() <= 3)
    rows = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fp % (1 << 64) for r in rows} == dict(enumerate(prints))
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(label))
    assert {r.doc_id for r in simhash.keep_first(docs).collect()} == set(label)


def test_leaks_also_with_other_numbers_and_names(spark):
    asked = ("Ann has 3 apples and gives 2 apples to Ben, who then eats 3 of them. "
             "How many kilometers did Ann walk in 5 hours to the shop?")
    other = asked.replace("3", "7").replace("Ann", "Zoe").replace("Ben", "Tim")
    mixed = other.replace("eats 7", "eats 6")  # the same benchmark value replaced by two values
    rows = [(1, "Before. " + asked), (2, "Some words before. " + other + " After."), (3, mixed), (4, None), (None, asked),
            (5, "nothing of the kind " * 30), (1, "Before. " + asked)]
    found = template_leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                      spark.createDataFrame([(9, asked), (8, "short"), (6, "the KIND nothing"), (5, "nothing of the kind!"), (5, "no such text"), (7, None)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.exact) for r in found.collect()) == [
        (1, 9, True), (2, 9, False), (3, 9, False), (5, 5, True), (5, 6, True)]


def test_leaks_dense_in_numbers_and_names(spark):
    dense = "Sort 12, 7, 3, 25, 9 and 14 from smallest to largest."
    named = "We saw how Ann and Ben and Cem and Dora went to the old market."
    rows = [(1, f"Task: {dense} Then stop."), (2, "Sort 15, 8, 2, 31, 6 and 17 from smallest to largest."),
            (3, f"it says {named.lower()} and so on"), (4, named.replace(" Ben", "\nBen").replace(" Dora", "\nDora")),
            (5, "Sort 15, 8, 2, 31, 6 and 17 by hand, 12, 7, 3, 25, 9 and 14 as well.")]
    found = template_leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                      spark.createDataFrame([(8, dense), (9, named)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.exact) for r in found.collect()) == [
        (1, 8, True), (2, 8, False), (3, 9, True), (4, 9, True)]


def test_leaks_of_an_item_that_is_nearly_all_numbers(spark):
    rows = [(1, "Compute 3 + 9 - 4 * 31 + 8 - 6 / 2 + 5 now"), (2, "Scores 3, 9, 4, 31, 8, 6, 2, 5, 7, 1 and 12")]
    found = template_leaks.find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(9, "Compute 12 + 7 - 3 * 25 + 1 - 4 / 6 + 8")], "item_id long, text string"))
    assert [(r.doc_id, r.words, r.exact) for r in found.collect()] == [(1, 9, False)]


def test_leaks_copied_up_to_a_changed_value(spark):
    asked = ("A farmer sells 40 eggs on the first day of the week and keeps the others in a cold room behind the "
             "house until the next market, where again 40 eggs are sold.")
    rows = [(1, asked.replace("again 40", "again 50")), (2, asked.replace("sells 40", "sells 50") + " Then")]
    found = template_leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                                      spark.createDataFrame([(9, asked)], "item_id long, text string"))
    assert sorted((r.doc_id, r.words, r.exact) for r in found.collect()) == [(1, 29, True), (2, 29, True)]


def test_archive_round_trip(spark):
    trap = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nb"  # looks like a record inside a page
    pages = [(1, "http://a/", "same"), (2, "http://b/", "same"), (3, None, None), (4, "http://c/", ""),
             (5, "http://d/", trap), (6, "http://e/", "é" * 5000), (7, "http://f/", "same")]
    path = new_output_dir(spark, "test-archive")
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = {int(r.record_id.split(":")[2]): r for r in warc.captures(warc.read_records(spark, path)).collect()}
    assert {k: r.refers_to for k, r in rows.items() if r.type == "revisit"} == {
        1: "urn:capture:7:response", 2: "urn:capture:7:response", 3: "urn:capture:4:response"}
    for key, _, page in pages:
        data, row = (page or "").encode(), rows[key]
        assert row.payload_bytes == len(data) and row.request is not None and len(row.metadata) == 1
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row.type == "revisit" or bytes(row.payload) == data


def test_archive_gives_back_every_small_page(spark):
    pages = spark.range(120_000).select(
        F.col("id").alias("page_id"), F.lit("http://a/").alias("url"),
        F.concat(F.repeat(F.lit("x"), (F.col("id") % 97).cast("int")), F.col("id").cast("string"),
                 F.repeat(F.lit("\r\n"), (F.col("id") % 5).cast("int"))).alias("html"))
    path = new_output_dir(spark, "test-archive")
    warc.write_pages(pages.repartition(3), path)
    records = warc.read_records(spark, path, with_payload=False)
    assert {r.type: (r["count"], r.n) for r in records.groupBy("type").agg(
        F.count("*").alias("count"), F.count_distinct("record_id").alias("n")).collect()} == {
        t: (120_000, 120_000) for t in ("response", "request", "metadata")}


def test_archive_of_nothing_of_repeated_rows_and_of_null_keys(spark):
    pages = spark.createDataFrame([(1, "http://a/", "p", 0), (1, "http://a/", "p", 0), (None, None, "p", 0)],
                                  "page_id long, url string, html string, digest int")
    for rows, kinds in ((pages, ["response", "response", "revisit"]), (pages.limit(0), [])):
        path = new_output_dir(spark, "test-archive")
        warc.write_pages(rows, path)
        assert sorted(r.type for r in warc.captures(warc.read_records(spark, path)).collect()) == kinds


def test_records_are_cut_by_their_length():
    def record(body: str) -> str:
        return f"1\r\nWARC-Type: resource\r\nContent-Length: {len(body)}\r\n\r\n{body}"

    bodies = ["a", "", "\r\n\r\n", "x\r\n\r\nWARC/1.y", "b\r\n"]
    joined = "\r\n\r\nWARC/1.".join(map(record, bodies)) + "\r\n\r\n"
    expected = [record(b).encode() for b in bodies]
    assert list(warc.cut_records([("f", p.encode()) for p in joined.split("\r\n\r\nWARC/1.")])) == expected
    assert list(warc.cut_records([("f", joined.encode())])) == expected  # every mark overlooked
    assert list(warc.cut_records([("f", expected[0][:-1]), ("g", expected[1])])) == [expected[0][:-1], expected[1]]


def test_url_rules_and_templates(spark):
    urls = [(1, "http://www.Example.com/en/1"), (2, "http://a.example.com/en/2?x#y"), (3, "https://b.net/es/9"), (4, None),
            (5, "no scheme"), (6, "http://x.org"), (7, "http://c.com/de/")]
    rows = {r.page_id: r for r in url_templates.judge(
        spark.createDataFrame(urls, "page_id long, url string"), jobs.URL_RULES).collect()}
    assert [rows[k].rule for k in range(1, 8)] == ["www.example.com/en/", "example.com/en/", "net/es/", None, None, None,
                                                   "com/"]
    assert (rows[2].host, rows[2].path, rows[2].verdict) == ("a.example.com", "/en/2", "block")
    assert (rows[4].host, rows[4].path, rows[4].verdict) == ("", "", "allow")
    labelled = [("h", f"/bad/{k}", False) for k in range(40)] + [("h", f"/good/{k}", True) for k in range(40)]
    purity = {r.template: r.purity for r in url_templates.learn_templates(
        spark.createDataFrame(labelled, "host string, path string, good boolean")).collect()}
    assert purity["/bad/*"] < 0.2 < 0.8 < purity["/good/*"]


def test_blocked_folders_do_not_spread_to_unlabelled_ones(spark):
    urls = [f"http://a.net/user{chr(97 + k % 26)}{chr(97 + k // 26)}/{k}" for k in range(60)] \
        + [f"http://a.net/{lang}/{k}" for lang in ("es", "fr") for k in range(3)]
    rows = url_templates.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"),
                               jobs.URL_RULES).collect()
    assert {r.page_id for r in rows if r.verdict == "block"} == set(range(60, 66))


def test_hosts_without_labels_are_judged_by_other_hosts(spark):
    urls = [f"http://{host}.net/{lang}/{k}" for host in "abc" for lang in ("es", "fr") for k in range(9)] \
        + ["http://a.org/es/1", "http://a.org/it/1", "http://b.com/it/1", "http://a.org/" + "x/" * 50_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r.verdict for r in url_templates.judge(pages, jobs.URL_RULES).collect()}
    assert [rows[k] for k in range(54, 58)] == ["block", "allow", "allow", "allow"]
    assert url_templates.judge(pages.limit(0), jobs.URL_RULES).count() == 0


def test_main_text_of_odd_pages():
    costs = main_text.costs_from({})
    page = ("<body><header><h1>Site</h1></header><div class='side-bar'>menu words and more of them</div><div><h2>Title</h2>"
            "<p>One <b>two</b>\n three &amp; four.<div class=ad>Buy</div><ul><li>First<li>Second</ul></div>"
            "<div id=comments><p>I disagree</div><footer>end</footer>")  # a made-up page with unclosed tags
    assert main_text.main_text(page, costs) == "Title\n\nOne two three & four.\n\nFirst\n\nSecond"
    assert [main_text.main_text(p, costs) for p in (None, "", "<", "<p>")] == ["", "", "<", ""]


def test_main_text_keeps_content_in_costly_or_hinted_elements():
    costs = main_text.costs_from({"div": (120, 220)})  # more often outside content than inside
    body = " ".join(["word"] * 100)
    for page in (f"<article><div>{body}</div></article>", f"<body><div><div>{body}</div></div></body>",
                 f"<article class='post category-social'><p>{body}</p></article>"):
        assert main_text.main_text(page, costs) == body
    page = f"<article><p>{body}</p><h2 id='search'>Search</h2><section id='related-work'><p>Others did.</p></section></article>"
    assert main_text.main_text(page, costs) == f"{body}\n\nSearch\n\nOthers did."


def test_main_text_without_what_surrounds_it_however_long():
    costs = main_text.costs_from({})
    body, more = " ".join(["word"] * 300), " ".join(["other"] * 800)
    for around in ("<div class='comments'>{}</div>", "<aside>{}</aside>", "<div id='comments' class='comments-area'><article "
                   "class='comment-body'>{}</article></div>", "<div class='sidebar-left widget-2'><p>{}</p></div>",
                   "<video>{}</video>", "<select><option>{}</select>", "<div class='ad-slot'>{}</div>", "<p class=cookie-notice>{}"):
        page = f"<body><article><h1>Title</h1><p>{body}</p></article>{around.format(more)}</body>"
        assert main_text.main_text(page, costs) == f"Title\n\n{body}", around
        page = f"<body><div class='content-sidebar-wrap'>{around.format(more)}<article><p>{body}</article></div></body>"
        assert main_text.main_text(page, costs) == body, around
    page = f"<form id='page'><article>Some <button>Like</button> words {body}</article></form>"  # the whole page is a form
    assert main_text.main_text(page, costs) == f"Some words {body}"


def test_main_text_takes_time_in_proportion_to_the_page():
    costs = main_text.costs_from({})
    started = time.perf_counter()
    for page in ("<a " * 300_000 + '"', "<a '" * 250_000 + ">", '<p class="x>' * 80_000, "<p>" * 300_000, "<!--" * 250_000,
                 "<i x='>" * 140_000, "&amp" * 250_000):
        main_text.main_text(page, costs)
    assert time.perf_counter() - started < 15


def test_tag_costs_are_learned_from_pages_that_mark_their_content(spark):
    page = "<body><div><ul><li>a</ul></div><article><p>one<p>two</article></body>"
    pages = spark.createDataFrame([(page,)] * 30 + [(None,), ("",), ("<article",)], "html string")
    costs = main_text.learn_costs(pages)
    assert costs["p"] == 0 < costs["div"] and costs["nav"] > 100
    assert main_text.learn_costs(pages.limit(0)) == main_text.costs_from({})
    texts = pages.select(main_text.main_text_column(F.col("html"), costs).alias("text")).distinct().collect()
    assert {r.text for r in texts} == {"one\n\ntwo", ""}


def test_licences_in_order():
    text = "Intro.\nReleased under the MIT License.\nThis work is licensed under the GNU General Public License, version 3."
    found = licence_rules.find_licences(text)
    assert [f["licence"] for f in found] == ["MIT", "GPL-3.0-only"]
    assert text[found[0]["start"]:found[0]["end"]].startswith("Released under")
    assert licence_rules.find_licences(None) == licence_rules.find_licences("no licence here") == []


def test_original_licence_notices():
    gpl = ("This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU General "
           "Public License as published by\nthe Free Software Foundation{} either version {} of the License, or\n"
           "(at your option) any later version.\n\nThis program is distributed in the hope that it will be useful,")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that "
           "the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, "
           "this\n   list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce "
           "the above copyright notice,\n   this list of conditions and the following disclaimer in the documentation\n"
           "   and/or other materials provided with the distribution.\n\n")
    notices = {
        "GPL-2.0-or-later": gpl.format(";", ";", 2), "GPL-3.0-or-later": gpl.format(":", ",", 3),
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL "
                   "was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in '
                      "compliance with the License.\nYou may obtain a copy of the License at\n\n    http://www.apache.org/",
        "BSD-2-Clause": bsd,
        "BSD-3-Clause": bsd + "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to "
                              "endorse or promote products derived from\n   this software without specific prior written "
                              "permission.",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
               "granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
        "CC-BY-SA-4.0": "This work is licensed under CC BY-SA 4.0. To view a copy of this license, visit the site."}
    for licence, notice in notices.items():
        assert [f["licence"] for f in licence_rules.find_licences(notice)] == [licence]


def test_licences_by_name():
    lesser = ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
              "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) "
              "any later version.")
    notices = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "// SPDX-License-Identifier: Apache-2.0\nimport x\n": ["Apache-2.0"],
        "# SPDX-License-Identifier: (GPL-2.0-or-later OR MIT)": ["GPL-2.0-or-later", "MIT"],
        "Distributed under the Boost Software License, Version 1.0. (See the file LICENSE)": ["BSL-1.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        lesser: ["LGPL-2.1-or-later"], lesser.replace("Lesser", "Affero").replace("2.1", "3"): ["AGPL-3.0-or-later"],
        "The code is available under the terms of the GNU Affero General Public License version 3 only.": ["AGPL-3.0-only"],
        "He studied at MIT under the best teachers and by himself.": [], "Released under the mitigation plan.": [],
        "by " * 300_000: [], "": []}
    for notice, licences in notices.items():
        assert [f["licence"] for f in licence_rules.find_licences(notice)] == licences, notice[:80]


def test_token_totals_count_each_batch_once(spark):
    ranks = {"v1": token_rollup.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))}
    schema = "sign int, text string, source string, lang string, tokenizer string"
    store = new_output_dir(spark, "test-totals")
    token_rollup.create_store(spark, store)
    assert token_rollup.totals(spark, store).count() == 0
    first = spark.createDataFrame([(1, "one two three", "s", "en", "v1"), (1, None, "s", None, "v1")], schema)
    revised = spark.createDataFrame([(-1, "one two three", "s", "en", "v1"), (1, "one", "s", "en", "v1"),
                                     (-1, None, "s", None, "v1")], schema)
    assert [token_rollup.apply_batch(b, store, n, ranks) for b, n in
            ((first, "a"), (revised, "b"), (revised, "b"), (first, "a"))] == [True, True, False, False]
    assert [tuple(r) for r in token_rollup.totals(spark, store).collect()] == [("s", "en", "v1", 1, 1)]


def test_toxicity_finds_held_out_texts(spark):
    rnd = random.Random(2)
    words = [f"wort{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)]
    rows = []
    for k in range(1200):
        text = rnd.choices(words, k=60)
        if toxic := k % 6 == 0:
            text[5:8] = ["you", "idiot", "zorgling"]  # the last one is a made-up insult
        rows.append((k, " ".join(text), int(toxic)))
    known = spark.createDataFrame(rows[:900], "key long, text string, label int")
    model = toxicity.fit(known)
    new = spark.createDataFrame([(*r, "clash") for r in rows[900:]] + [(-1, None, 0, "x")],
                                "key long, text string, score int, features string")
    scored = toxicity.score(new, model).select("row.key", "row.score", F.col("score").alias("p")).collect()
    assert len(scored) == 301
    assert all((r.p > 0.5) == bool(r[1]) for r in scored)
    assert toxicity.fit(known.limit(0)).trees is None
