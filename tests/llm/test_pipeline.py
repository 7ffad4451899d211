"""Every stage of the corpus pipeline on small made-up rows, odd ones and clashing column names included."""

from __future__ import annotations

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hedonic.llm.jobs import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
#: Names that the stages' own columns have, too.
CLASHING = ["row", "kept", "rule", "n_words", "text_hash", "class_id", "copy_id", "set_id", "key", "spans", "start", "topic", "n_tokens", "tokens", "words", "sampled", "weight", "ids"]


def prose(k: int, n: int = 80) -> str:
    return " ".join(f"word{k}x{j}" for j in range(n))


ROWS = [
    *[(k, prose(k), ["en", "de", None][k % 3], ["web", "books", None][k % 3 if k < 30 else 0], 1) for k in range(60)],
    (60, prose(7) + " more", "en", "web", 1),
    (61, prose(61) + " user: alice7 pwd: hunter22x", "en", "web", 1),  # a made-up credential
    (62, prose(62, 200_000), "en", "web", 1),
    (63, "too short", "en", "web", 1),
    (64, "", None, None, None),
    (65, None, None, None, None),
    (None, prose(66), "en", "web", 1),
    (None, None, None, None, None),
    (5, prose(5), "de", None, 1),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    labels = [(k, 1, 0) for k in range(40)] + [(3, None, None), (None, 1, 0), (999, 0, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


def clashing(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    return table.selectExpr("*", *[f"concat('{name} of ', doc_id) AS {name}" for name in CLASHING])


def applied(spark, folder, stage, rows):
    docs = clashing(spark, rows)
    result = stage(spark, docs, folder)
    assert result.columns == docs.columns
    found = result.collect()
    assert all(row[name] == (None if row.doc_id is None else f"{name} of {row.doc_id}") for row in found for name in CLASHING)
    return [tuple(row)[:5] for row in found]


def test_poor_documents_go_and_others_stay_whole(spark, folder):
    found = applied(spark, folder, corpus_pipeline.drop_poor_documents, ROWS)
    assert Counter(found) == Counter(r for r in ROWS if r[1] and r[1] != "too short")


def test_one_of_each_group_of_copies_stays(spark, folder):
    found = applied(spark, folder, corpus_pipeline.drop_near_copies, ROWS)
    assert Counter(r[:2] for r in found) == Counter({r[:2] for r in ROWS if r[0] != 60})


def test_secrets_are_masked_and_every_row_stays(spark, folder):
    found = applied(spark, folder, corpus_pipeline.mask_secrets, ROWS)
    clean = lambda r: r[1] and r[1].replace("user: alice7 pwd: hunter22x", "[SECRET] [SECRET]")
    assert Counter(found) == Counter((r[0], clean(r), r[2], r[3], r[4] if r[1] is None else len(clean(r))) for r in ROWS)


def test_drawn_documents_are_whole_rows_with_words(spark, folder):
    found = applied(spark, folder, corpus_pipeline.balance_sources, ROWS)
    assert found and not Counter(found) - Counter(r for r in ROWS if r[1])


def test_every_row_is_encoded(spark, folder):
    library = Tokenizer.from_file(tokenizer_file())
    found = corpus_pipeline.encode_tokens(spark, clashing(spark, ROWS), folder).collect()
    expected = [(r[0], tuple(library.encode(r[1] or "", add_special_tokens=False).ids)) for r in ROWS]
    assert Counter((r.doc_id, tuple(r.ids)) for r in found) == Counter(expected) and all(r.n_tokens == len(r.ids) for r in found)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_an_empty_table_stays_empty(spark, folder, stage):
    assert stage(spark, clashing(spark, []), folder).isEmpty()


def test_stages_follow_each_other(spark, folder):
    found = corpus_pipeline.run(spark, folder).collect()
    assert found and {r.doc_id for r in found} <= {r[0] for r in ROWS} - {60, 63, 64, 65} and all(r.n_tokens for r in found)
