"""Corpus operators against brute-force versions, on small made-up rows with nulls, empty texts, ties and copies."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rupeeline.llm.components import connected_components
from rupeeline.llm.decontamination import benchmark_passages, drop_contaminated
from rupeeline.llm.host_reputation import judge_pages, registered_domain
from rupeeline.llm.licenses import RULES as RULES_OF_LICENSES
from rupeeline.llm.licenses import SENTENCES, find_licenses
from rupeeline.llm.near_copies import keep_first_copies, near_copies
from rupeeline.llm.page_tree import Page
from rupeeline.llm.page_text import decode, extract_main_text, fit_page_model
from rupeeline.llm.quality import fit_quality_model, keep_good, score_quality
from rupeeline.llm.repeated_text import _number_of_parts, _units, cut_repeats, remove_repeats
from rupeeline.llm.sharing import grouped_by_number, join_hot
from rupeeline.llm.source_mix import mix_sources
from rupeeline.llm.toxicity import _sequences, fit_toxicity_model, score_toxicity
from rupeeline.llm.vector_links import link_vectors

DOCS = "doc_id long, text string, source string"
RULES = [("org", "/", "allow"), ("bad.org", "/x", "block")]


def _sentence(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(5)
    shared = [_sentence(draw, 60) for _ in range(3)]
    rows = [(0, None, None), (1, "", "a"), (2, "ab" * 200, "a"), (3, "ab" * 90 + "x", "b")]
    for i in range(4, 70):
        at = draw.randint(0, 200)
        rows.append((i * 7 % 101 + 101 * (i % 2), _sentence(draw, 8) + shared[i % 3][at:at + draw.randint(0, 160)] + "é" * (i % 4), "abc"[i % 3]))
    copy = _sentence(draw, 300)
    rows += [(900, copy, "hot"), (901, copy, "hot"), (902, copy + " zz", "hot")]
    return list({r[0]: r for r in rows}.values())


def test_repeats_match_brute_force(spark, docs):
    first: dict[bytes, int] = {}
    texts = sorted((i, (t or "").encode()) for i, t, _ in docs)
    for i, t in texts:
        for p in range(len(t) - 49):
            first.setdefault(t[p:p + 50], i)
    expected = {}
    for i, t in texts:
        cut = bytearray(len(t))
        for p in range(len(t) - 49):
            if first[t[p:p + 50]] < i:
                cut[p:p + 50] = b"\1" * 50
        runs = sum(c and (p == 0 or not cut[p - 1]) for p, c in enumerate(cut))
        left = bytes(x for x, c in zip(t, cut) if not c)
        expected[i] = (len(t), sum(cut), runs, hashlib.sha256(left).hexdigest())
    rows = remove_repeats(spark.createDataFrame(docs, DOCS).repartition(5)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == expected
    assert sum(v[1] > 0 for v in expected.values()) > 10


def test_parts_grow_in_number_not_in_size(spark, docs, monkeypatch):
    rows = spark.createDataFrame(docs, DOCS)
    whole = {r.doc_id: r for r in remove_repeats(rows).collect()}
    monkeypatch.setattr("rupeeline.llm.repeated_text.PART_BYTES", 500)
    assert _number_of_parts(rows) > 20
    assert {r.doc_id: r for r in remove_repeats(rows).collect()} == whole
    groups = grouped_by_number(spark.range(60).selectExpr("cast(id % 6 as int) part"), "part", 6).applyInArrow(lambda t: t.slice(0, 1), "part int")
    assert [len(task) for task in groups.rdd.glom().collect()] == [1] * 6


def test_units_that_agree_in_half_their_hash_are_kept(spark):
    """Of very many texts that go on differently after one passage, two whose edges have half of the hash in common."""
    n, passage = 400_000, _sentence(random.Random(1), 20)[:60].encode()
    texts = np.empty((n, 70), np.uint8)
    texts[:, :60] = np.frombuffer(passage, np.uint8)
    texts[:, 60:] = np.random.default_rng(1).integers(65, 91, (n, 10))
    start, count, anchor, content = _units(texts.ravel(), np.arange(n + 1) * 70, 50)
    edge = np.flatnonzero(start % 70 + count + 49 > 60)
    half = np.stack([anchor[edge], content[edge] >> np.uint64(32)], 1)
    order = np.lexsort(half.T)
    same = (half[order][1:] == half[order][:-1]).all(1) & (content[edge][order][1:] != content[edge][order][:-1])
    at = int(np.flatnonzero(same)[0])
    pair = [texts[start[edge[order[i]]] // 70].tobytes() for i in (at, at + 1)]
    same_bytes = next(i for i in range(60, 71) if i == 70 or pair[0][i] != pair[1][i])
    rows = remove_repeats(spark.createDataFrame([(i, t.decode()) for i, t in enumerate(pair)], "doc_id long, text string").repartition(2, "doc_id")).collect()
    assert {r.doc_id: r.n_removed for r in rows} == {0: 0, 1: same_bytes}


def test_rows_that_share_an_id_keep_their_own_spans(spark):
    draw = random.Random(4)
    first, second, new = (_sentence(draw, 30) for _ in range(3))
    rows = [(1, first), (2, second), (5, new), (5, first), (5, "x" + second)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id, r.kept_text) for r in got) == sorted([(1, first), (2, second), (5, new), (5, ""), (5, "x")])


def test_columns_named_like_results_are_kept(spark):
    text = _sentence(random.Random(2), 30)
    docs = spark.createDataFrame([(1, "a", text, None), (2, "b", text + "!", 7)], "n_bytes long, kept_text string, text string, doc_id long")
    docs = docs.withColumn("doc_id", F.col("n_bytes"))
    assert [tuple(r) for r in cut_repeats(docs).orderBy("doc_id").collect()] == [(1, "a", text, 1), (2, "b", "!", 2)]
    assert remove_repeats(docs).columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]


def test_near_copies_match_brute_force(spark, docs):
    df = spark.createDataFrame(docs, DOCS)
    rows = {r.doc_id: r for r in near_copies(df).collect()}
    group = {i: i for i in rows}
    for _ in rows:
        for i in rows:
            for j in rows:
                if ((rows[i].fingerprint ^ rows[j].fingerprint) & (2**64 - 1)).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[group[i]] == group[i] for i in rows):
            break
    assert {i: r.component_id for i, r in rows.items()} == group
    assert group[901] == 900 and group[1] == 0
    assert keep_first_copies(df, 3).count() == len(set(group.values()))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (60, 60)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 50: 50, 51: 50, 60: 60}


def test_mix_reaches_targets(spark, docs):
    rows = mix_sources(spark.createDataFrame(docs, DOCS), block_words=4, shard_words=200).collect()
    assert len(rows) == len(docs) and all(r.taken <= 3 * r.size for r in rows)
    total = sum(r.size for r in rows)
    targets = {r.source: r.target for r in rows}
    assert abs(sum(targets.values()) - total) < 1e-6 * total
    for source, target in targets.items():
        assert abs(sum(r.taken for r in rows if r.source == source) - target) <= 4 * 8


def test_small_sources_that_tie_come_near_their_targets(spark):
    """Words of 300 equal sources, and of a few that differ, add up to the corpus."""
    rows = [(i, "a b c d e f g", f"s{i:03d}") for i in range(300)]
    for docs in (rows, rows + [(1000 + i, "w " * 5_000, "t" * (i + 1)) for i in range(3)] + [(2000, "one", "u")]):
        got = mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
        assert abs(sum(r.taken for r in got) - sum(r.size for r in got)) <= 16
        taken = {}
        for r in got:
            taken[r.source] = taken.get(r.source, 0) + r.taken
        assert all(abs(taken[r.source] - r.target) <= max(1, r.target / 100) and r.taken <= 3 * r.size for r in got)


def test_benchmark_passages_are_found_and_clean_text_is_left(spark, docs):
    draw = random.Random(8)
    items = [(i, _sentence(draw, 30).capitalize()) for i in range(5)] + [(9, None), (10, "Too short")]
    leaks = [(2000, "Before it. " + items[2][1].upper() + "! And after", "a"), (2001, " ".join(items[3][1].split()[:29] + ["changed"]), "a"),
             (2002, " ".join(items[4][1].split()[:15]), "a"), (2003, "too short", "a"),
             (2004, " ".join(["new", *items[0][1].split()[1:29], "changed"]), "a")]
    df, bench = spark.createDataFrame(docs + leaks, DOCS), spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_passages(df, bench).collect()} == {(2000, 2), (2001, 3), (2004, 0)}
    assert drop_contaminated(df, bench).count() == len(docs) + 2


def test_items_that_stand_in_the_benchmark_several_times(spark, monkeypatch):
    draw = random.Random(9)
    text, template = _sentence(draw, 30), _sentence(draw, 15)
    items = [(i, text if i % 2 else text.upper() + "!") for i in range(10)] + [(i, f"{template} {_sentence(draw, 15)}") for i in range(10, 20)]
    docs = [(1, " ".join(text.split()[:29] + ["changed"])), (2, " ".join(items[12][1].split()[:29] + ["changed"])), (3, f"{template} {_sentence(draw, 15)}")]
    df, bench = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    whole = {(r.doc_id, r.item_id, round(r.similarity, 9)) for r in benchmark_passages(df, bench).collect()}
    assert {x[:2] for x in whole} == {(1, i) for i in range(10)} | {(2, 12)}
    monkeypatch.setattr("rupeeline.llm.decontamination.ITEMS_AT_ONCE", 7)
    assert {(r.doc_id, r.item_id, round(r.similarity, 9)) for r in benchmark_passages(df, bench).collect()} == whole


def test_classifiers_tell_held_out_texts_apart(spark):
    draw = random.Random(2)
    rows = []
    for i in range(600):
        text = _sentence(draw, draw.randint(20, 60)).capitalize() + "."
        good, toxic = i % 4 != 0, i % 5 == 0
        if toxic:  # an insult made up for the test
            text = text.replace(" ", " zorkhead ", 3)
        rows.append((i, text if good else text.upper().replace(" ", "*** "), int(good), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    known, new = df.where("doc_id < 400"), df.where("doc_id >= 400")
    quality = fit_quality_model(df.select("doc_id", "text"), known.where("quality = 1"))
    scores = {r.doc_id: r.score for r in score_quality(new, quality).collect()}
    assert np.mean([(scores[i] >= 0.3) == good for i, _, good, _ in rows[400:]]) > 0.95
    assert keep_good(new, quality).columns == df.columns
    toxicity = fit_toxicity_model(df.select("doc_id", "text"), known.select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in score_toxicity(new, toxicity).collect()}
    assert np.mean([(scores[i] >= 0.3) == toxic for i, _, _, toxic in rows[400:]]) > 0.95


def test_toxicity_model_keeps_every_sequence(spark):
    draw = random.Random(3)
    text = " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(6_000))
    docs = spark.createDataFrame([(i, text, i % 2) for i in range(12)], "doc_id long, text string, toxic int")
    model = fit_toxicity_model(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    data = np.frombuffer(text.encode(), np.uint8)
    start = np.arange(0, len(data), 9)
    assert not np.isnan(model._look_up(_sequences(data, start, start + 8)[0])).any()


def test_main_text_of_an_unseen_layout(spark):
    html = ('<body><div class="site-nav"><a href=/>Home</a> <a href=/b>News</a></div><div id="story"><h1>A &amp; B</h1>'
            "<p>First  long paragraph, with words\nthat go on.<p>Second long paragraph, with other words.</div>"
            '<div class="comments-list"><p>I do not agree with this, said a reader.</p></div><script>var a="<p>";</script></body>')
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages, fit_page_model(pages)).collect()}
    text = "A & B\nFirst long paragraph, with words that go on.\nSecond long paragraph, with other words."
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}
    assert decode([-1, 0, 1, 0], np.array([1.0, -3.0, 2.0, 1.0])) == [True, False, False, True]


def test_registered_domains(spark):
    hosts = {"a.b.example.co.uk:8080": ("example.co.uk", "co.uk"), "co.uk": ("co.uk", "uk"), "www.example.com": ("example.com", "com"),
             "x.com.io": ("x.com.io", "com.io"), "localhost:80": ("localhost", "localhost"), "": ("", "")}
    df = spark.createDataFrame([(h,) for h in hosts], "h string")
    assert {r[0]: tuple(r[1:]) for r in df.select("h", *registered_domain(F.col("h"))).collect()} == hosts


def test_quotes_inside_tags_are_not_text():
    """An apostrophe in a plain attribute value, a bracket in a quoted one, and quotes that never close."""
    for html, runs in [("<p data-t=it's>One</p><p>Two's", ["One", "Two's"]), ('<p title="a > b">One</p>', ["One"]),
                       ("<p class='x' id=a\"b>One<br/>two</p>", ["One two"]), ("<p " + 'a="b" ' * 2_000 + "<p>One", None)]:
        found = [text for _, text, _ in Page(html).runs]
        assert found == runs if runs else found[-1] == "One"


def test_licenses_and_urls(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that:\n"
           " * Redistributions of source code must retain the above copyright notice.\n"
           " * Redistributions in binary form must reproduce the above copyright notice.")
    rows = [(1, bsd), (2, None), (3, "Text.\nLicensed under the Apache License, Version 2.0."), (4, "my driving licence")]
    got = {r.doc_id: r.licenses for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["BSD-2-Clause"], 2: [], 3: ["Apache-2.0"], 4: []}
    urls = [(1, "HTTP://A.Bad.ORG/x/1?q"), (2, "http://bad.org/y#t"), (3, None), (4, "no url"), (5, "http://other.net")]
    got = {r.page_id: r for r in judge_pages(spark.createDataFrame(urls, "page_id long, url string"), RULES).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("a.bad.org", "/x/1", "bad.org/x", "block")
    assert (got[2].rule, got[2].verdict) == ("org/", "allow")
    assert (got[3].host, got[4].path, got[5].rule) == ("", "", None) and got[5].verdict in ("allow", "block")


def test_every_license_is_found_by_its_standard_notice(spark):
    gnu = ("This {} is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as published by\n"
           "# the Free Software Foundation{} version {}")
    later = " of the License, or\n# (at your option) any later version."
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
           "1. Redistributions of source code must retain the above copyright notice. 2. Redistributions in binary form must reproduce the above copyright notice.")
    work = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    notices = [
        ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
        ("BSD-3-Clause", bsd + " 3. Neither the name of the copyright holder nor the names of its\n contributors may be used to endorse or promote products."),
        ("BSD-2-Clause", bsd),
        ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, subject to the following conditions: "
                "The above copyright notice and this permission notice shall be included in all copies."),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
        ("AGPL-3.0", gnu.format("program", ":", "Affero ", ", either", 3) + later),
        ("LGPL-3.0", gnu.format("library", ":", "Lesser ", ", either", 3) + later),
        ("LGPL-2.1", gnu.format("library", ";", "Lesser ", "; either", 2.1) + later),
        ("GPL-3.0-or-later", gnu.format("program", ":", "", ", either", 3) + later),
        ("GPL-2.0-or-later", gnu.format("program", ";", "", "; either", 2) + later),
        ("GPL-3.0", gnu.format("program", ":", "", ",", 3) + "."),
        ("GPL-2.0", gnu.format("program", ";", "", ";", 2) + "."),
        ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License."),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0."),
        ("CC-BY-NC-SA-4.0", work.format("-NonCommercial-ShareAlike")), ("CC-BY-NC-ND-4.0", work.format("-NonCommercial-NoDerivatives")),
        ("CC-BY-NC-4.0", work.format("-NonCommercial")), ("CC-BY-SA-4.0", work.format("-ShareAlike")), ("CC-BY-4.0", work.format("")),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
        ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
        ("All-rights-reserved", "Copyright 2020 A. Writer. All rights reserved."),
    ]
    assert [name for name, _ in notices] == [name for name, _ in RULES_OF_LICENSES]
    tags = ["Apache-2.0", "MIT", "BSD-3-Clause", "BSD-2-Clause", "GPL-3.0", "GPL-2.0", "MPL-2.0", "GPL-3.0-or-later", "LGPL-2.1", "AGPL-3.0"]
    notices += [(name, f"// SPDX-License-Identifier: {name}\nint main()") for name in tags]
    rows = [(i, f"Some text. {notice}\nMore text.") for i, (_, notice) in enumerate(notices)]
    got = {r.doc_id: r.licenses for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: [name] for i, (name, _) in enumerate(notices)}


def test_licenses_that_users_add(spark):
    docs = spark.createDataFrame([(1, "Covered by the Made-Up\nLicence, v. 9! All rights reserved."), (2, "the made")], "doc_id long, text string")
    got = find_licenses(docs, {**SENTENCES, "the made up licence v 9": "made_up"}, [("Made-Up-9", "(made_up )"), *RULES_OF_LICENSES])
    assert {r.doc_id: (r.licenses, r.sentences) for r in got.collect()} == {1: (["Made-Up-9", "All-rights-reserved"], ["made_up", "all_rights"]), 2: ([], [])}


def test_join_of_hot_and_other_keys(spark):
    left = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i}") for i in range(30)], "id long, k string")
    right = left.groupBy("k").count().selectExpr("k", "count n", "upper(k) big")
    got = join_hot(left, right, "k", "n", share=4)
    assert got.columns == ["k", "id", "big"]
    assert sorted(r.id for r in got.collect()) == list(range(30)) and got.where("big <> upper(k)").isEmpty()


def test_vector_links_match_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(150, 16))
    rows = np.vstack([base, base[:40] + 0.05 * draw.normal(size=(40, 16)), base[:5], base[:3] * 2])
    odd = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [float("nan")] * 16), (1004, [1.0])]
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd, "vec_id long, embedding array<double>")
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    expected = {i: n for i, n in enumerate(((unit @ unit.T >= 0.9).sum(1) - 1).tolist())}
    got = {r.vec_id: r for r in link_vectors(df).collect()}
    assert sum(got[i].n_links for i in expected) >= 0.98 * sum(expected.values())
    assert all(got[i].n_links <= n for i, n in expected.items())
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)


@pytest.mark.parametrize("list_rows", [2_000, 4])
def test_vectors_of_every_length_are_linked(spark, monkeypatch, list_rows):
    """Each length has its own index; short lists make it choose more pivots."""
    monkeypatch.setattr("rupeeline.llm.vector_links.LIST_ROWS", list_rows)
    draw = np.random.default_rng(7)
    rows = [draw.normal(size=n).tolist() for n in [12] * 60 + [5] * 20 + [3]]
    rows += [rows[0], rows[61], [2 * x for x in rows[80]]] + [(np.array(r) + 0.01 * draw.normal(size=12)).tolist() for r in rows[1:9]]
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()}
    for i, a in enumerate(rows):
        links = sum(len(a) == len(b) and i != j and np.dot(a, b) >= 0.9 * np.linalg.norm(a) * np.linalg.norm(b) for j, b in enumerate(rows))
        assert got[i].n_links == links
    assert [got[i].component_id for i in (81, 82, 83)] == [0, 61, 80]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert remove_repeats(none).count() == near_copies(none).count() == mix_sources(none).count() == find_licenses(none).count() == 0
    assert benchmark_passages(none, none.selectExpr("doc_id item_id", "text")).count() == 0
    assert score_quality(none, fit_quality_model(none, none)).count() == 0
    assert score_toxicity(none, fit_toxicity_model(none, none.selectExpr("doc_id", "1 toxic"))).count() == 0
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_main_text(pages, fit_page_model(pages)).count() == judge_pages(pages, RULES).count() == 0
