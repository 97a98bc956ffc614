"""Operators on training text against brute-force versions and round trips.

All texts, pages and labels here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import random
import timeit
import tracemalloc
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gridlens.llm import (corpus, licences, main_text, mixture, near_dups, packing, quality_cnn,
                          quality_rules, syncmers, token_files, warc)
from gridlens.llm.encode import Encoder
from gridlens.session import job_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(n)]
    return " ".join(w + "." * (i % 12 == 11) for i, w in enumerate(words))


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 400)
    edited = base.replace(" ", " changed ", 5)
    texts = [base, base, edited, base.upper(), None, "", " \n\t", "one", "two words", "é ΑΣ x́ <|endoftext|>",
             "spam " * 300, "x" * 200_000, prose(2, 9000), prose(3, 60), "a\x1cb  c\x85d", "日本語 テキスト。"]
    out = [(i * 3, t, None if i % 5 == 0 else "en", f"s{i % 3}", None, "extra")
           for i, t in enumerate(texts)]
    return out + [(700 + i, prose(i, 80), "de", "s9", 1, None) for i in range(30)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@lru_cache
def reference_tokenizer():
    return Tokenizer.from_file(corpus.default_tokenizer())


def direct_ids(text):
    return reference_tokenizer().encode(text or "", add_special_tokens=False).ids + [1]


def test_word_cache_changes_no_ids(rows):
    encode = Encoder(corpus.default_tokenizer())
    for text in [r[1] for r in rows] + ["don't. Don'T, İX ß. ŉa ǅ, 12ab!! ½", "a,b .,; É É"]:
        assert encode(text) + encode.pack([1]) == encode.pack(direct_ids(text))


def test_quality_measures(docs, rows, none):
    measured = docs.select("doc_id", quality_rules.quality_measures(docs["text"]).alias("m"))
    got = {r["doc_id"]: r["m"] for r in measured.collect()}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        seen = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        again = {i + j for i, w in enumerate(seen) if seen.count(w) > 1 for j in range(3)} \
            if len(words) < 1000 else set()
        assert got[doc_id]["n_words"] == len(words)
        assert got[doc_id]["n_repeat_words"] == len(again)
    assert got[0]["kept"] and got[36]["kept"]
    assert not got[30]["kept"] and not got[12]["kept"]
    assert quality_rules.keep_good(none).count() == 0


def test_repetition_below_the_base_limit_is_found_by_compression():
    import zstandard
    compress = zstandard.ZstdCompressor(level=3).compress
    half = prose(5, 1500) + " " + "".join(f"{i:06d} same line of text\n" for i in range(1500))
    measured = quality_rules.measure_text(half, compress)
    assert measured[-1] > 0.1 and not measured[-3]
    noise = base64.b85encode(random.Random(1).randbytes(4000)).decode()
    noise = " ".join(noise[i:i + 20] for i in range(0, len(noise), 20))
    assert quality_rules.measure_text(noise, compress)[-4:-2] == (False, False)


def test_encoded_bytes_are_rejected_alone_and_in_a_long_text():
    import zstandard
    compress = zstandard.ZstdCompressor(level=3).compress
    # Random bytes made up for the test, in base64 lines of 76 characters.
    encoded = base64.encodebytes(random.Random(5).randbytes(300_000)).decode()
    words = random.Random(6).choices(prose(6, 100).split(), k=9000)
    for text in (encoded[:6000], " ".join(words)[:8000] + encoded[:72_000],
                 prose(7, 16_000) + encoded[:72_000]):
        *_, base_failed, kept, _, _ = quality_rules.measure_text(text, compress)
        assert not base_failed and not kept


def test_classifier_is_right_on_held_out_documents(spark, data_root):
    base = f"{data_root}/sf0.1"
    scored = quality_cnn.score_documents(spark, base).join(corpus.labels(spark, base), "doc_id")
    found = scored.filter("held_out and quality is not null").select("predicted", "quality").collect()
    assert len(found) > 500
    assert sum(r[0] == r[1] for r in found) / len(found) > 0.95


def test_classifier_without_labels_or_text(docs, none):
    marks = none.selectExpr("doc_id", "cast(null as int) quality")
    net = quality_cnn.fit(*quality_cnn.training_sample(docs, marks))
    assert quality_cnn.score_text(net, None) == quality_cnn.score_text(net, "") == 0.5


def test_main_text():
    page = ("<html><head><title>T</title><style>p{}</style></head><body><header>Site</header>"
            "<ul class='menu'><li><a href=x>Home</a></ul><article><h1>Head &amp; tail</h1>"
            "<p>First  <b>bold</b>\n part<br>goes on &eacute;<p>Second, long enough part of it"
            "<form>mail</form></article><div class='comment-list'><p>I disagree with all of this,"
            " at length and with many words</p></div><footer>&copy; me</footer></body>")
    assert main_text.extract_text(page) == \
        "Head & tail\nFirst bold part goes on é\nSecond, long enough part of it"
    for odd in (None, "", "<", "</p></div>", "<script>x", "<!-- ", "<p" * 1000, "<div>" * 5000):
        assert isinstance(main_text.extract_text(odd), str)


def test_layout_wrappers_keep_their_article():
    text = "An article, long enough to be most of what this page has to say."
    rest = "<div class='sidebar'><p>Other things</p></div><div id=comments><p>I agree</p></div>"
    for name in ("content-sidebar-wrap", "has-sidebar", "no-sidebar", "elementor-widget-container",
                 "widget", "sidebar"):
        for page in (f"<div class='{name}'><article><p>{text}</p></article></div>{rest}",
                     f"<div class='x {name}'><p>{text}</p></div>{rest}",
                     f"<form><div id='{name}'><main><p>{text}</p></main>{rest}</div></form>"):
            assert main_text.extract_text(page) == text, page
    thread = f"<div id=comments><article class=comment-body><p>{text * 3}</p></article></div>"
    assert main_text.extract_text(f"<article><p>{text}</p></article>{thread}") == text


def test_fingerprints(docs, rows, none):
    got = {r["doc_id"]: r for r in syncmers.with_neighbours(docs).mapInArrow(
        syncmers.fingerprint_rows, syncmers.RESULT).collect()}
    texts = [r[1] or "" for r in rows]
    assert len(got) == len(rows)
    for i, (doc_id, *_) in enumerate(rows):
        after, half = texts[(i + 1) % len(rows)], len(texts[i]) // 2
        edited = texts[i][:len(texts[i]) - half] + after[:half]
        assert got[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert got[0]["fingerprint"] == got[3]["fingerprint"] and got[0]["near_next"] == 1
    assert got[3]["near_next"] > 0.9 and got[700]["near_next"] < 0.1 < got[700]["near_edited"]
    assert syncmers.with_neighbours(none).count() == 0


def test_short_texts_share_anchors_with_their_edited_copy():
    for n in range(20, 161):
        text, other = prose(n, 60)[:n], prose(n + 1000, 60)[:n]
        own, edited = (syncmers.anchors(t.encode()) for t in (text, syncmers.edit(text, other)))
        assert 0 < syncmers.likeness(own, edited) < 1, n


def test_archive_round_trip(spark):
    # Made-up pages: equal ones, an empty and a null one, and a URL with a line end.
    made = [(5, "u", "<p>é"), (2, "http://a\r\nX: y", "<p>é"), (9, None, ""), (7, "v", None), (1, "w", "b")]
    path = job_folder(spark, "warc-test")
    warc.write_archive(spark.createDataFrame(made, "page_id long, url string, html string"), path)
    kind, refers = warc.header_field("WARC-Type"), warc.header_field("WARC-Refers-To")
    records = warc.read_records(spark, path)
    got = {r[0]: r[1:] for r in records.select(
        "page_id", "payload", kind, refers, warc.sha1_base32(records["payload"])).collect()}
    for page_id, _, html in made:
        data = (html or "").encode()
        assert bytes(got[page_id][0]) == data
        assert got[page_id][3] == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {k: v[1] for k, v in got.items()} == {
        1: "response", 2: "response", 5: "revisit", 7: "response", 9: "revisit"}
    assert got[5][2] == "<urn:x-page:2>" and got[9][2] == "<urn:x-page:7>"
    warc.export_warc_files(records, f"{path}/files")
    files = spark.read.format("binaryFile").load(f"{path}/files").collect()
    content = b"".join(bytes(f["content"]) for f in files)
    assert content.count(b"WARC/1.1\r\n") == 5 and content.endswith(b"\r\n\r\n")


def test_token_files_round_trip(spark, docs, rows):
    path = job_folder(spark, "token-test") + "/files"
    token_files.write_token_files(docs, path, corpus.default_tokenizer(), 64, tokens_per_file=500)
    found = token_files.with_starts(token_files.read_token_files(spark, path))
    got = {r["doc_id"]: r for r in found.collect()}
    start = 0
    for doc_id, text, *_ in sorted(rows):
        ids = direct_ids(text)
        want = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (got[doc_id]["start"], got[doc_id]["n_tokens"]) == (start, len(ids))
        assert bytes(got[doc_id]["ids"]) == want
        start += len(ids)


def test_reading_token_files_gives_their_memory_back():
    ids = np.arange(1 << 18, dtype="<u4").tobytes()
    content = pa.py_buffer(token_files.file_bytes([1, None], [ids, ids], np.dtype("<u4"), 2048,
                                                  {"part": 0, "file": 0}))
    assert token_files.file_documents(content).column("ids").to_pylist() == [ids, ids]
    tracemalloc.start()
    for _ in range(10):
        token_files.file_documents(content)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < len(ids)


def test_packing_keeps_every_id_once(spark, docs, rows, none):
    pieces = packing.pack(docs, job_folder(spark, "pack-test"), corpus.default_tokenizer())
    found = pieces.collect()
    for doc_id, text, *_ in rows:
        own = sorted((p["start"], bytes(p["ids"])) for p in found if p["doc_id"] == doc_id)
        assert b"".join(i for _, i in own) == b"".join(
            i.to_bytes(4, "little") for i in direct_ids(text))
    spans = sorted((p["sequence_id"] * packing.LENGTH + p["offset"], p["length"]) for p in found)
    assert all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:]))
    assert all(p["offset"] + p["length"] <= packing.LENGTH for p in found)
    whole = packing.sequences(pieces).orderBy("sequence_id").collect()
    assert all(len(s["ids"]) == 4 * packing.LENGTH for s in whole[:-1])
    assert packing.pack(none, job_folder(spark, "pack-none"), corpus.default_tokenizer()).count() == 0


def test_budgets_go_to_siblings_first(spark):
    made = [(["article", "en", "a"], 100), (["article", "en", "b"], 1000),
            (["article", "de", "a"], 1000), (["note", "en", "a"], 1000)]
    leaves = spark.createDataFrame(made, "path array<string>, tokens long")
    mix = mixture.Mix(weights={}, budget_share=1200 / 3100, max_epochs=1)
    got = {tuple(r["path"]): r["budget"] for r in mixture.leaf_budgets(leaves, mix).collect()}
    assert [round(got[tuple(p)]) for p, _ in made] == [100, 200, 300, 600]


def test_mixture_spends_its_budgets(spark, docs, none):
    used = mixture.mix_documents(docs, job_folder(spark, "mix-test"), mixture.Mix(),
                                 corpus.default_tokenizer())
    counts = used.groupBy("doc_id").count().collect()
    assert counts and max(r["count"] for r in counts) <= 2
    assert mixture.mix_documents(none, job_folder(spark, "mix-none"), mixture.Mix(),
                                 corpus.default_tokenizer()).count() == 0


def test_licences(spark):
    bsd = " ".join(licences.SENTENCES[k] for k in ("bsd-intro", "bsd-source", "bsd-binary"))
    made = [("Text\nReleased under the MIT License.\nMore", ["MIT"]), (None, []), ("", []),
            ("The licence is unclear.", []), (bsd, ["BSD-2-Clause"]),
            (bsd + "\n" + licences.SENTENCES["bsd-names"], ["BSD-3-Clause"]),
            (licences.SENTENCES["bsd-binary"] + " " + licences.SENTENCES["bsd-intro"], [])]
    frame = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(made)], "doc_id int, text string")
    got = {r["doc_id"]: r["licences"] for r in licences.scan(frame).collect()}
    assert [got[i] for i in range(len(made))] == [want for _, want in made]


def test_licence_notices_on_a_line_of_their_own(spark):
    made = [("He saw the,\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
            ("Copyright 2024 IBM\nLicensed under the MIT License.", ["MIT"]),
            ('So "it is"\r\nLicensed under the MIT\r\nLicense.\r\nMore', ["MIT"]),
            ("This project is\nlicensed under the ISC License.", ["ISC"]),
            ("This is not\nlicensed under the MIT License.", []),
            ("Licensed under the GNU General Public License, version 2\nor any later one.", [])]
    frame = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(made)], "doc_id int, text string")
    got = {r["doc_id"]: r["licences"] for r in licences.scan(frame).collect()}
    assert [got[i] for i in range(len(made))] == [want for _, want in made]


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
HEADERS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
""",
    "BSD-2-Clause": BSD,
    "BSD-3-Clause": BSD + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
""",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.
""",
    "LGPL-2.1-or-later": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.
""",
    "LGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Lesser General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
""",
    "AGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
""",
    "EPL-2.0": """This program and the accompanying materials are made
available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/
""",
    "BSL-1.0": """Distributed under the Boost Software License, Version 1.0.
(See accompanying file LICENSE_1_0.txt or copy at
http://www.boost.org/LICENSE_1_0.txt)
""",
    "Unlicense": """This is free and unencumbered software released into the public domain.
""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
}


def test_bsd_text_may_name_its_holder(spark):
    holders = ("the University of Somewhere", "Example Inc.", "the copyright holders")
    made = [(i, HEADERS["BSD-3-Clause"].replace("the copyright holder", holder))
            for i, holder in enumerate(holders)]
    found = licences.scan(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert [r["licences"] for r in found] == [["BSD-3-Clause"]] * 3


def test_every_licence_rule_finds_its_wrapped_header(spark):
    assert HEADERS.keys() == licences.RULES.keys()
    made = [(licence, "Copyright 2024 A. Writer\n" + "\n".join(mark + x for x in text.split("\n")))
            for licence, text in HEADERS.items() for mark in ("", "# ", " * ", "// ")]
    made += [("", f"{mark}This is not\n{mark}licensed under the MIT License.")
             for mark in ("# ", " * ", "// ")]
    frame = spark.createDataFrame(made, "want string, text string")
    ids = licences.sentence_ids(frame["text"])
    got = frame.select("want", "text", licences.licences(ids).alias("got")).collect()
    assert [r for r in got if ",".join(r["got"]) != r["want"]] == []


def test_every_licence_notice_is_found_alone_in_a_text(spark):
    found, _ = licences.known_sentences()
    made = [(text, key) for text, key in found.items() if key.startswith("notice-")]
    frame = spark.createDataFrame(made, "text string, key string")
    ids = frame.select("text", "key", licences.sentence_ids(frame["text"]).alias("ids")).collect()
    assert len(ids) > 100 and [r["text"] for r in ids if r["ids"] != [r["key"]]] == []


def test_near_duplicates_equal_brute_force(spark, docs, none):
    base = prose(8, 150).split()
    rng = random.Random(4)
    made = []
    for i in range(120):  # one large group of edited copies, many of them near the threshold
        words = [w if rng.random() > 0.06 * (i % 8) / 7 else f"w{rng.random()}" for w in base]
        made.append((i + 1000, " ".join(words), "en", "s", 1, ""))
    every = docs.union(spark.createDataFrame(made, SCHEMA))
    rule = near_dups.Rule(3, 85)
    got = {r["doc_id"]: r for r in
           near_dups.near_duplicates(every, job_folder(spark, "near-test"), rule).collect()}
    sets = {}
    for r in every.collect():
        words = (r["text"] or "").encode().lower().split()
        sets[r["doc_id"]] = {tuple(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and root[a] != root[b] and \
                    100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    assert {i: r["component_id"] for i, r in got.items()} == root
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert near_dups.near_duplicates(none, job_folder(spark, "near-none"), rule).count() == 0


def test_documents_without_an_id_stay_once_for_each_text(spark):
    one, other = prose(11, 80), prose(12, 80)
    made = [(i, t, "en", "s", 1, "") for i, t in ((None, one), (None, one), (None, other), (1, one),
                                                  (2, one))]
    kept = near_dups.keep_one_of_each(spark.createDataFrame(made, SCHEMA),
                                      job_folder(spark, "no-id-test")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted(
        [(0, one), (0, other), (1, one)])


def test_pipeline_stages_hand_on_documents(spark, data_root):
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["quality rules", "quality classifier", "near duplicates", "mixture", "packing"]
    pieces = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert pieces.count() > 0


def test_deeply_nested_unknown_tags_take_time_in_proportion():
    def seconds(depth: int) -> float:
        html = "".join(f"<x-{i}><p>word</x-unknown>" for i in range(depth))
        return min(timeit.repeat(lambda: main_text.TreeBuilder().feed(html), number=1, repeat=3))

    assert seconds(8000) < 12 * seconds(1000)
