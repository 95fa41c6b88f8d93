"""The corpus pipeline from documents to mix, stage by stage, on made-up documents with odd rows and columns."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    draw = random.Random(12)
    say = lambda n: " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n)).capitalize() + "."
    clean = {i: f"{say(draw.randint(10, 60))} {say(draw.randint(10, 60))}" for i in range(150)}
    junk = {i: say(draw.randint(20, 120)).upper().replace(" ", "*** ") for i in range(200, 260)}
    item, passage = say(30), say(60)
    rows = [*clean.items(), *junk.items(), (300, clean[3]), (301, f"{say(40)} {item}"), (302, f"{say(40)} {passage}"), (303, f"{say(50)} {passage}"), (304, None), (305, "")]
    docs = spark.createDataFrame([(i, t, "en", "s" * (i % 2 + 1), len(t or ""), i) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, n_bytes long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i, _ in rows if i % 2 and i < 260]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    now, kept = docs, []  # what each stage leaves
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, now, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        now = spark.read.parquet(f"{tmp_path}/{number}")
        kept.append({r.doc_id for r in now.select("doc_id").collect()})
        assert number == 4 or (now.columns == docs.columns and now.where("n_bytes <> doc_id").isEmpty())
    assert len(kept[0] & set(clean)) > 140 and not kept[0] & set(junk)
    assert 300 not in kept[1] and kept[1] & set(clean) == kept[0] & set(clean)
    cut = {r.doc_id: r for r in spark.read.parquet(f"{tmp_path}/2").collect()}
    assert kept[2] == kept[1] and passage in cut[302].text and passage[:50] not in cut[303].text and cut[303].n_chars == len(cut[303].text)
    assert kept[2] - kept[3] == {301} and kept[4] == kept[3]
    whole = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, now.collect()))
