"""Placement, vector search, mixing and the quality model on small made-up rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from hedonic.llm import metric_tree, mixing, quality_model, shard_table
from hedonic.session import run_folder


def test_shards_hold_equal_shares_and_few_slots_move():
    names = [f"s{k}" for k in range(20)]
    full, fewer = shard_table.fill_table(names, 10_007), shard_table.fill_table(names[:-1], 10_007)
    shares = [full.count(k) for k in range(20)]
    assert max(shares) - min(shares) <= 1
    assert sum(a != b for a, b in zip(full, fewer, strict=True)) < 0.1 * len(full)
    with pytest.raises(ValueError):
        shard_table.fill_table(names, 10_000)


def test_every_row_is_placed(spark):
    docs = spark.createDataFrame([(None, "x"), (1, "y"), (1, "z")], "doc_id long, shard string")
    rows = shard_table.place(docs, ["a", "b"]).collect()
    assert len(rows) == 3 and len({r.shard for r in rows if r.doc_id == 1}) == 1


def test_shards_hold_all_rows_where_placement_says(spark):
    docs = spark.createDataFrame([(k % 300, f"text {k}", "old", 1) for k in range(900)] + [(None, None, "old", 2)], "doc_id long, text string, shard string, slot int")
    path, names = run_folder(spark, "shards"), ["a", "b", "c"]
    shard_table.write_shards(docs, path, names)
    written = Counter((r.doc_id, r.text, r.slot, r.shard) for r in spark.read.parquet(path).collect())
    assert written == Counter((r.doc_id, r.text, r.slot, r.shard) for r in shard_table.place(docs, names).collect()) and written.total() == 901


def test_vector_search_equals_scanning_all(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "TREE_ROWS", 300)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")  # trees and queries span batches
    data = np.random.default_rng(0).normal(size=(900, 8)).round(1)
    data[100:200] = data[0]  # ties
    odd = [(5000, None), (5001, [None] * 8), (5002, [float("nan")] * 8), (5003, [float("inf")] * 8), (5004, []), (5005, [1e30] * 8)]
    vectors = spark.createDataFrame([*((k, v.tolist()) for k, v in enumerate(data)), *odd], "vec_id long, embedding array<float>")
    found = metric_tree.search(vectors, vectors.where("vec_id % 100 = 0")).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert metric_tree.search(vectors.limit(0), vectors).isEmpty() and metric_tree.search(vectors, vectors.limit(0)).isEmpty()
    whole = np.floor(data.astype(np.float32).astype(float) * 1024).astype(int)
    expected = set()
    for q in range(0, 900, 100):
        scores = whole @ whole[q]
        best = [k for k in np.lexsort((np.arange(900), -scores)) if k != q][:10]
        expected |= {(q, rank, int(k), int(scores[k])) for rank, k in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected


@pytest.mark.parametrize("size", [1, 1000, 2**25])  # the products of the last exceed what a double holds exactly
def test_queries_search_a_tree_together(size):
    pick = np.random.default_rng(2)
    towns = pick.normal(size=(12, 6)) * 5
    vectors = np.floor((towns[pick.integers(0, 12, 3000)] + pick.normal(size=(3000, 6)) * 0.2) * size).astype(np.int64)
    vectors[:400] = vectors[0]  # more equal vectors than a page holds
    names = np.arange(3000) // 2  # every id comes twice
    queries, own = np.concatenate([vectors[::70], np.zeros((1, 6), np.int64)]), np.append(names[::70], -1)
    tree = metric_tree.MetricTree(vectors, names, int((vectors * vectors).sum(1).max()))
    pages = [tree.root]
    for page in pages:
        pages += page.get("below", [])
    assert max(len(page.get("rows", ())) for page in pages) <= metric_tree.PAGE
    for query, name, best in zip(queries, own, tree.best(queries, 7, own), strict=True):
        entries = [(score, -other) for score, other in zip((vectors @ query).tolist(), names.tolist(), strict=True) if other != name]
        assert best == sorted(entries, reverse=True)[:7]


def test_raked_weights_meet_every_target(spark):
    pick = np.random.default_rng(1)
    rows = [(f"s{a}", f"l{b}", c, int(pick.integers(1, 1000))) for a in range(6) for b in range(3) for c in range(2)]
    mix = mixing.rake(spark.createDataFrame(rows, "source string, lang string, topic int, tokens long"), power=0.5, keep=0.5)
    factor = {r.source: r.factor for r in mix.sources.collect()}
    for at in range(3):
        sizes, got = {}, {}
        for row in rows:
            weight = factor[row[0]] * mix.langs[row[1]] * mix.topics[row[2]]
            sizes[row[at]] = sizes.get(row[at], 0) + row[3]
            got[row[at]] = got.get(row[at], 0) + row[3] * weight
        total = sum(v**0.5 for v in sizes.values())
        assert all(abs(got[k] - v**0.5 / total) < 1e-3 for k, v in sizes.items())


def test_topics_are_fitted_on_all_texts(spark):
    rows = [(k, f"w{k % 7} number{k}" if k >= 3 else f"rare{k}") for k in range(5000)] + [(9000, "rare0"), (9001, None)]
    model = mixing.fit_topics(spark.createDataFrame(rows, "doc_id long, text string"))
    assert model.stages[1].numDocs == 5000 and sum(model.stages[-1].summary.clusterSizes) == 5000


def test_mixing_an_empty_corpus(spark):
    none = spark.createDataFrame([], "doc_id long, source string, lang string, text string")
    described = mixing.describe(none, mixing.fit_topics(none))
    assert mixing.draw(described, mixing.rake(mixing.token_cells(described))).isEmpty()


def test_quality_model_on_rows_it_has_not_seen(spark):
    words = lambda k: " ".join(f"w{(k * 7 + j) % 50}{'##' if k % 3 == 0 else ''}" for j in range(40))
    docs = spark.createDataFrame([(k, words(k)) for k in range(300)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(300)], "doc_id long, quality int")
    model = quality_model.fit(quality_model.labelled_texts(docs, labels))
    scored = quality_model.score(docs, model).withColumn("unseen", quality_model.held_out()).collect()
    unseen = [r for r in scored if r.unseen and r.doc_id < 300]
    assert len(scored) == 302 and all(0 <= r.score <= 1 for r in scored)
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in unseen]) > 0.95
    assert {r.score for r in quality_model.score(docs, None).collect()} == {0.5}


def test_shares_of_marks_from_one_pass_over_a_text(spark):
    texts = [None, "", "plain words", "A1#", "ÄÖ ß é 12", "\U0001d400 x \n!?|<>", "Ab" * 9 + "c" * 99, "NO SPACE9\t$%&*"]
    rows = quality_model._features(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "text")
    found = rows.select("id", *[f"__{name}" for name in quality_model.STRUCTURE])
    count = {"symbols": lambda c: c in "#*$%&|<>", "marks": lambda c: c in "!?", "capitals": str.isupper, "digits": lambda c: c in "0123456789"}
    for row in found.collect():
        text = texts[row["id"]] or ""
        for name in quality_model.STRUCTURE:
            assert row[f"__{name}"] == pytest.approx(min(1, 5 * sum(map(count[name], text)) / max(len(text), 1)))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(__text") == 1
