"""Text operators against brute force, library results and round trips, on small made-up rows."""

from __future__ import annotations

import random
import re
import tracemalloc
import uuid
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from hedonic.llm import bpe, pretokens, quality_rules, repeats, secret_scan, shingles, similar_sets, token_files
from hedonic.llm.jobs import tokenizer_file
from hedonic.session import run_folder

BLANK = r"[\x20\x09-\x0D]"
ODD = [(None, None), (1, None), (2, ""), (3, " \n\t"), (4, "a"), (4, "a"), (5, "é😀 'll 'st  x"), (6, "a b " * 3000)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


@pytest.fixture(scope="module")
def mixed():
    """Random strings of parts that tokenizers, counts and patterns treat specially; all made up."""
    pick = random.Random(1)
    parts = ["'s", "'re", " ", "  ", "\n", "a", "Bé", "9", "½", "!", "#", "日本", "😀", "<|endoftext|>", "token=", "AKIA", "ABCDEF123456", "0123456789abcdef" * 2, "user: bob7 "]
    return ODD + [(100 + i, "".join(pick.choices(parts, k=pick.randint(0, 40)))) for i in range(400)]


def test_encoding_equals_the_library_and_decodes(spark, mixed):
    library = Tokenizer.from_file(tokenizer_file())
    found = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in bpe.round_trip(frame(spark, mixed), tokenizer_file()).collect()}
    expected = set()
    for key, text in mixed:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.add((key, len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256((text or "").encode()).hexdigest()))
    assert found == expected
    encoded = bpe.encode(frame(spark, mixed), tokenizer_file()).collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in encoded) == Counter((key, tuple(library.encode(text or "", add_special_tokens=False).ids)) for key, text in mixed)


def test_memory_does_not_grow_with_the_texts_of_a_batch(monkeypatch):
    pick = random.Random(8)
    texts = [" ".join(f"{pick.getrandbits(20):x}" for _ in range(1000)) for _ in range(700)]
    # Powers of the hash base that earlier calls left would hide what these need.
    monkeypatch.setattr(pretokens, "_powers", [np.ones(1, np.uint64)] * 2)
    words = pretokens.WordIds(lambda new: (np.zeros(len(new), np.int64), np.ones(len(new), np.int64)), {})
    pretokens._kinds()  # made once, whatever the texts
    for work, most in ((shingles.shingle_sets, 80e6), (words.encode, 30e6)):
        tracemalloc.start()
        assert sum(1 for _ in work(texts)) == len(texts)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < most


def test_a_new_word_takes_no_work_on_those_known():
    words = pretokens.WordIds(lambda new: (np.zeros(len(new), np.int64), np.ones(len(new), np.int64)), {})
    many = " ".join(chr(0x4E00 + k // 1000) + chr(0x4E00 + k % 1000) for k in range(300_000))
    assert [len(x) for x in words.encode([many])] == [300_000]
    tracemalloc.start()
    assert [len(x) for x in words.encode(["anew"])] == [1]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1e6


def test_distinct_words_get_the_ids_of_the_library(monkeypatch):
    monkeypatch.setattr(pretokens, "REMEMBERED_WORDS", 5_000)  # so that it forgets some
    monkeypatch.setattr(pretokens, "CHUNK_CHARS", 50_000)
    pick, library = random.Random(9), Tokenizer.from_file(tokenizer_file())
    texts = ["".join(pick.choices(["\n", " ", "  ", "ab", "é", "ing", "日", "tion", "7", "!", "st", "ou"], k=5000)) for _ in range(100)]
    found = token_files._library_ids(library.to_str()).encode(texts)
    assert all(list(x) == library.encode(text, add_special_tokens=False).ids for x, text in zip(found, texts, strict=True))


@pytest.mark.parametrize("most", [1, 50_000, 2**33])
def test_packed_ids_come_back(most):
    for size in (0, 1, 1023, 1025, 9000):
        ids = np.random.default_rng(size).integers(0, most, size).astype(np.uint64)
        words, runs = token_files.pack(ids)
        assert (token_files.unpack(words) == ids).all()
        if len(runs) > 2:
            assert (token_files.unpack(words[runs[2] :]) == ids[2 * token_files.RUN :]).all()


def test_token_files_keep_order_and_places(spark, mixed):
    library, path = Tokenizer.from_file(tokenizer_file()), run_folder(spark, "token-files")
    token_files.write(frame(spark, mixed), path, tokenizer_file(), end_id=0)
    rows = sorted(token_files.read(spark, path).collect(), key=lambda r: r.start)
    keys = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert keys == sorted(keys) and len(rows) == len(mixed)
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    texts = dict(mixed)
    assert all(list(r.ids) == [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0] for r in rows)


def test_counts_of_words_lines_and_windows(spark, mixed):
    for row in quality_rules.text_counts(frame(spark, mixed)).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        twice = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.sub(BLANK, "", x)]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(twice))


def test_rules_learned_from_labels_reject_what_they_describe(spark):
    text = lambda k, end: " ".join(f"w{k}x{j}{end}" for j in range(60 + k % 7))
    docs = frame(spark, [(k, text(k, "##" if k % 4 == 0 else "")) for k in range(400)])
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(0, 400, 1)], "doc_id long, quality int")
    rules = quality_rules.learn(quality_rules.labelled_counts(docs, labels))
    assert {r.doc_id for r in quality_rules.judge(docs, rules).where("kept").collect()} == {k for k in range(400) if k % 4}
    assert quality_rules.learn(quality_rules.labelled_counts(docs, labels.limit(0))) == []


def test_conditions_are_counted_by_exceeded_thresholds(spark):
    rows = spark.createDataFrame([(1, 0), (1, 2), (0, 1), (0, 2)], "bad long, capitals int")
    found = quality_rules._tally(rows, {"capitals": [0.25, 0.5]})
    assert {(c.above, c.threshold): n for c, n in found.items()} == {(True, 0.25): (1, 2), (False, 0.25): (1, 0), (True, 0.5): (1, 1), (False, 0.5): (1, 1)}


def test_secrets_lie_where_patterns_match_and_weak_parts_need_each_other(spark, mixed):
    assign = re.compile(r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""")
    for row, text in [(r, dict(mixed)[r.doc_id] or "") for r in secret_scan.scan(frame(spark, mixed)).collect()]:
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert [tuple(x) for x in row.strong] == sorted(found)
    # Made-up credentials: an account and a value near each other, each alone, and both too far apart.
    made_up = [(1, "user: alice7 pwd: hunter22x"), (2, "user: alice7"), (3, "pwd: hunter22x"), (4, "user: alice7" + " word" * 200 + " pwd: hunter22x")]
    spans = {r.doc_id: len(r.spans) for r in secret_scan.scan(frame(spark, made_up)).collect()}
    assert spans == {1: 2, 2: 0, 3: 0, 4: 0}
    masked = {r.doc_id: r.text for r in secret_scan.redact(frame(spark, made_up)).collect()}
    assert masked[1] == "[SECRET] [SECRET]" and masked[2] == "user: alice7"


def test_spans_that_start_together_get_one_mask(spark):
    (row,) = secret_scan.redact(frame(spark, [(1, "token://abcdefgh.io user: bob77")])).collect()  # a made-up credential
    assert row.text == "[SECRET] [SECRET]"


def test_credentials_of_code_and_settings_are_masked(spark):
    # Made-up credentials, as settings and code hold them; none was ever valid.
    value = "Zx9+Qw7/" * 5
    made_up = [
        (1, f"aws_access_key_id = AKIAMADEUPMADEUP12\naws_secret_access_key = {value}"),
        (2, "DB_USER=alice7\nDB_PASS=hunter22x"),
        (3, '{"user": "alice7", "pwd": "hunter22x"}'),
        (4, f"{{'accessKeyId': 'MADEUP12MADEUP', 'secretAccessKey': '{value}'}}"),
        (5, "DB_PASS=hunter22x"),
    ]
    masked = {r.doc_id: r.text for r in secret_scan.redact(frame(spark, made_up)).collect()}
    assert not any(part in masked[k] for k in range(1, 5) for part in (value, "alice7", "hunter22x", "MADEUP"))
    assert masked[2] == "DB_[SECRET]\nDB_[SECRET]" and masked[5] == made_up[4][1]


@pytest.mark.parametrize("most", [repeats.MOST, 2])
def test_removed_bytes_are_those_of_strings_found_elsewhere(spark, monkeypatch, most):
    monkeypatch.setattr(repeats, "MOST", most)
    pick, length = random.Random(5), 50
    source = "".join(pick.choices("abcdé \n", k=1500))
    rows = ODD + [(100 + i, "".join(source[(a := pick.randrange(1400)) : a + pick.randrange(5, 150)] for _ in range(pick.randrange(6)))) for i in range(120)]
    data = [(t or "").encode() for _, t in rows]
    count = Counter(x[i : i + length] for x in data for i in range(len(x) - length + 1))
    expected = []
    for (key, _), x in zip(rows, data, strict=True):
        gone = {j for i in range(len(x) - length + 1) if count[x[i : i + length]] > 1 for j in range(i, i + length)}
        kept = bytes(b for j, b in enumerate(x) if j not in gone)
        expected.append((key, len(x), len(gone), sum(j - 1 not in gone for j in gone), sha256(kept).hexdigest()))
    found = [tuple(r) for r in repeats.remove_repeats(frame(spark, rows), run_folder(spark, "anchors"), length=length).collect()]
    assert Counter(found) == Counter(expected)


def test_index_finds_the_longest_match_of_every_row():
    pick = np.random.default_rng(3)
    for _ in range(60):
        rows, columns, length = int(pick.integers(1, 30)), 12, 7
        frames, group = pick.integers(0, 2, (rows, columns)).astype(np.uint16), np.sort(pick.integers(0, 3, rows))
        for row in frames:
            row[: pick.integers(0, 3)] = row[columns - pick.integers(0, 3) :] = 256  # beyond a text's ends
        expected = []
        for i, row in enumerate(frames):
            same = [(row == other) & (row != 256) for j, other in enumerate(frames) if i != j and group[i] == group[j]]
            at = [k for k in range(columns - length + 1) if any(x[k : k + length].all() for x in same)]
            expected.append((at[0], at[-1] + length) if at else None)
        start, stop = repeats.long_matches(repeats.run_index(frames, group), rows, length)
        assert [(a, b) if b else None for a, b in zip(start.tolist(), stop.tolist(), strict=True)] == expected


def test_anchors_do_not_depend_on_pieces(monkeypatch):
    data = np.random.default_rng(4).integers(0, 4, 5000).astype(np.uint8)
    whole = repeats._anchors(data, 50, 32)
    monkeypatch.setattr(repeats, "PIECE", 700)
    parts = {x[0]: x for x in zip(*repeats._anchors(data, 50, 32), strict=True)}
    assert list(parts.values()) == list(zip(*whole, strict=True))


def test_similar_documents_are_linked_as_by_comparing_all(spark):
    pick = random.Random(2)
    base = [[f"w{pick.randrange(500)}" for _ in range(80)] for _ in range(12)]
    rows = ODD[:4]
    for k in range(150):
        words = list(base[k % 12])
        for _ in range(pick.randrange(3)):
            words[pick.randrange(80)] = uuid.uuid5(uuid.NAMESPACE_OID, str(k)).hex
        rows.append((100 + k, " ".join(words)))
    sets = [frozenset(tuple(w[i : i + 5]) for i in range(len(w) - 4)) or frozenset([tuple(w)] if w else []) for w in ((t or "").split() for _, t in rows)]
    linked = lambda a, b: a and b and 5 * len(a & b) >= 4 * len(a | b)
    expected = Counter((key, sum(bool(linked(a, b)) for j, b in enumerate(sets) if i != j)) for i, ((key, _), a) in enumerate(zip(rows, sets, strict=True)))
    found = similar_sets.similar_classes(frame(spark, rows), run_folder(spark, "shingles")).collect()
    assert Counter((r.doc_id, r.n_links) for r in found) == expected
    assert all(r.class_id == r.doc_id for r in found if not r.n_links)


def test_groups_with_equal_sums_of_hashes_are_told_apart(spark):
    sets = [(3773, [1] * 3), (4154, [1] * 3), (3180, [2] * 3), (4213, [2] * 3)]  # both pairs have one sum
    leaves = similar_sets._leaves(spark.createDataFrame(sets, "set_id long, picks array<long>"), 1)
    assert leaves.select("size", "members").distinct().count() == 2


def test_plans_do_not_grow_with_every_split(spark):
    sets = [(k, [k % 5, k % 10, k % 15]) for k in range(1200)]
    leaves = similar_sets._leaves(spark.createDataFrame(sets, "set_id long, picks array<long>"), 1)
    assert leaves._jdf.queryExecution().executedPlan().toString().count("Exchange") <= 6
    assert {(r.size, r["count"]) for r in leaves.groupBy("leaf", "size").count().collect()} == {(40, 40)}


def test_linked_nodes_hang_on_their_smallest(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    random.Random(6).shuffle(chain)
    edges = [*chain, (7, 3), (3, 7), (9, 3), (5, 5), (20, 30), (30, 25)]
    found = [tuple(r) for r in similar_sets.components(spark.createDataFrame(edges, "a long, b long")).collect()]
    assert sorted(found) == [(7, 3), (9, 3), (25, 20), (30, 20), *((k, 100) for k in range(101, 161))]


def test_one_near_copy_stays_where_ids_repeat(spark):
    a, b, c = (" ".join(f"{name}{k}" for k in range(80)) for name in "abc")
    rows = [(1, a), (5, a + " more"), (5, b), (7, c), (7, c + " more"), (None, b + " more"), (8, None)]
    kept = [r.text for r in corpus_pipeline.drop_near_copies(spark, frame(spark, rows), "").collect()]
    assert Counter(t and t.removesuffix(" more") for t in kept) == Counter([a, b, c, None]) and {a, b} < set(kept)


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, [])
    assert bpe.round_trip(none, tokenizer_file()).isEmpty()
    assert secret_scan.scan(none).isEmpty()
    assert repeats.remove_repeats(none, run_folder(spark, "anchors")).isEmpty()
    assert similar_sets.similar_classes(none, run_folder(spark, "shingles")).isEmpty()
