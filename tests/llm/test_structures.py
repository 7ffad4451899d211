"""The prefix trie, the manifest and the URL filter against plain Python versions, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from hedonic.llm import manifest, mixing, url_filter
from hedonic.llm.prefix_trie import prefix_trie
from hedonic.llm.url_filter import END, START, Rule
from hedonic.session import run_folder

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(rows, silent=()):
    """Expected rows of prefix_trie."""
    said = defaultdict(list, {c: [] for c in silent})
    for conv, turn, role, text in rows:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(x[2:] for x in sorted(s)) for c, s in said.items()}
    members, children = defaultdict(list), defaultdict(list)
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, found = {}, {}, Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * len(node[-1][1].encode() if node else b"") + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(paths[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found[min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], sha256(ends.encode()).hexdigest()] += 1
    return found


@pytest.mark.parametrize("height", [2, 8])
def test_trie_counts_what_conversations_share(spark, height):
    pick = random.Random(3)  # chat turns are made up
    rows = [(c, t, pick.choice(["user", None]), pick.choice(["héllo", "a", None])) for c in range(0, 9000, 60) for t in range(pick.randrange(1, 7))]
    rows += [(20_000, t, "user", "a") for t in range(40)] + [(None, 1, "user", "a"), (20_001, None, "user", "x"), (20_001, 3, "user", "y")]
    rows += [(30_000 + k, 1, "system", "same start") for k in range(9000)]
    turns = spark.createDataFrame(rows, TURNS)
    found = Counter(tuple(r) for r in prefix_trie(turns, spark.createDataFrame([(50_000,), (0,), (0,)], "conv_id long"), height=height).collect())
    assert found == plain_trie(rows, silent=[50_000])


def test_trie_of_nothing_and_of_silent_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert prefix_trie(none).isEmpty()
    (root,) = prefix_trie(none, spark.createDataFrame([(7,), (None,)], "conv_id long")).collect()
    assert (root.conv_id, root.depth, root.n_convs, root.n_leaves, root.ends_sha256) == (7, 0, 1, 1, sha256(b"7").hexdigest())


def test_a_log_tells_every_nodes_place():
    for leaves in (1, 2, 16, 17, 255, 257, 1000, 4096):
        levels = manifest.levels_over(leaves)
        nodes = [[str(k).zfill(manifest.DIGEST).encode() for k in range(leaves)]]
        for _ in range(levels):
            below = nodes[-1]
            nodes.append([manifest.digest(b"".join(below[k : k + 16])) for k in range(0, len(below), 16)])
        log = manifest.completed(nodes[0], levels)
        assert len(nodes[-1]) == 1 and len(log) == manifest.DIGEST * sum(map(len, nodes))
        for level, row in enumerate(nodes):
            for index, node in enumerate(row):
                at = manifest.DIGEST * manifest.position(level, index, leaves, levels)
                assert log[at : at + manifest.DIGEST] == node


def plain_audit(rows):
    """Expected rows of audit, from rows (doc_id, source, text, text received)."""
    h = lambda *x: sha256("".join(x).encode()).hexdigest()
    leaf = lambda *x: h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in x])

    def tree(nodes):
        nodes, beside = [(d, [k]) for k, d in enumerate(nodes)], [[] for _ in nodes]
        while len(nodes) > 1:
            above = []
            for a in range(0, len(nodes), 16):
                run = [d for d, _ in nodes[a : a + 16]]
                for k, (_, below) in enumerate(nodes[a : a + 16]):
                    for i in below:
                        beside[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
                above.append((h(*run), [i for _, below in nodes[a : a + 16] for i in below]))
            nodes = above
        return nodes[0][0], beside

    groups = defaultdict(list)
    for doc, source, text, now in rows:
        groups[source].append((doc is not None, doc or 0, leaf(doc, source, text), leaf(doc, source, now), doc))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([x[2] for x in sorted(groups[s], key=lambda x: x[:3])]) for s in names]
    root, upper = tree([t[0] for t in trees])
    found = Counter()
    for s, (subroot, beside), above in zip(names, trees, upper, strict=True):
        for (_, _, own, now, doc), path in zip(sorted(groups[s], key=lambda x: x[:3]), beside, strict=True):
            for left, right in path + above:
                now = h(left, now, right)
            found[doc, own, subroot, root, h(*[x for pair in path + above for x in pair]), now, now == root] += 1
    return found


def test_proofs_lead_to_the_root_unless_the_text_changed(spark):
    sources = [None, "", "é", "z", *[f"s{k}" for k in range(20)]]
    rows = [(k, sources[k % 24], f"text {k}", f"text {k}" if k % 7 else "changed") for k in range(300)]
    rows += [(1000 + k, "large", f"t{k}", f"t{k}") for k in range(4500)]
    rows += [(None, "z", None, None), (3, "z", "twice", "twice"), (3, "z", "twice", "twice"), (4, "z", "x" * 3_000_000, "x")]
    docs = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, source string, text string, arrived string, leaf string")
    found = manifest.audit(docs, run_folder(spark, "manifest"), columns=["doc_id", "source", "text"], received={"text": "arrived"})
    assert Counter(tuple(r) for r in found.collect()) == plain_audit(rows)
    assert manifest.audit(docs.limit(0), run_folder(spark, "manifest"), columns=["doc_id"]).isEmpty()
    (one,) = manifest.audit(docs.where("doc_id = 5"), run_folder(spark, "manifest"), columns=["doc_id"]).collect()
    assert one.leaf == one.subroot == one.root and one.verified and one.proof_sha256 == sha256(b"").hexdigest()


RULES = (Rule(True, "org"), Rule(False, "bad.org", "/x"), Rule(False, "com", "/ads/"))


def test_the_longest_rule_decides(spark):
    urls = ["http://a.org/x", "http://bad.org/xy", "http://sub.BAD.org/x?q", "https://notbad.org/x", "http://a.org", "http://a.com/ads/1", "x.org/", None, "", "a://b://c.org/"]
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(spark.createDataFrame([(u, u) for u in urls], "url string, page string"), RULES, key="url").collect()}
    assert found["http://a.org/x"] == ("a.org", "/x", "org/", "allow") and found["http://sub.BAD.org/x?q"] == ("sub.bad.org", "/x", "bad.org/x", "block")
    assert found["http://bad.org/xy"][2] == "bad.org/x" and found["https://notbad.org/x"][2] == "org/" and found["http://a.com/ads/1"][3] == "block"
    assert found["http://a.org"][:3] == ("a.org", "", None) and found["x.org/"][:3] == found[None][:3] == ("", "", None) and found["a://b://c.org/"][:2] == ("b:", "//c.org/")


def test_scores_equal_those_of_two_plain_models(spark):
    pick = random.Random(4)
    word = lambda letters: "".join(pick.choices(letters, k=6))
    pages = [(k, f"http://{word('abcd')}.org/{word('ab')}") for k in range(150)] + [(k, f"http://{word('wxyz')}.com/ads/{word('xyé')}") for k in range(150, 300)]
    pages += [(300 + k, f"http://{word('abcd')}.net/{word('ab')}") for k in range(40)] + [(400 + k, f"http://{word('wxyz')}.net/{word('xy')}") for k in range(40)]
    pages += [(500, None), (501, "http://w.net/" + "x" * 3000), (501, "http://w.net/" + "x" * 3000)]
    found = url_filter.judge(spark.createDataFrame(pages, "page_id long, url string"), RULES).collect()
    context = url_filter.CONTEXT

    def model(texts):
        seen, after = Counter(), defaultdict(Counter)
        for text in texts:
            text = START * context + text + END
            for at in range(context, len(text)):
                for k in range(context + 1):
                    seen[text[at - k : at + 1]] += 1
                    after[text[at - k : at]][text[at]] += 1

        def chance(gram):
            lower = chance(gram[1:]) if len(gram) > 1 else 1 / 256
            own = after.get(gram[:-1])
            return (seen[gram] + len(own) * lower) / (own.total() + len(own)) if own else lower

        return chance

    allowed, blocked = (model([r.host + r.path for r in found if r.rule and r.verdict == v]) for v in ("allow", "block"))
    for r in found:
        if r.rule is None:
            text = START * context + r.host + r.path + END
            score = sum(math.log(allowed(text[k - context : k + 1]) / blocked(text[k - context : k + 1])) for k in range(context, len(text))) / (len(text) - context)
            assert r.score == pytest.approx(score, abs=1e-9)
    verdicts = [(r.page_id, r.verdict) for r in found if r.rule is None]
    assert len(found) == len(pages) and {v for k, v in verdicts if k < 400} == {"allow"} and {v for k, v in verdicts if 400 <= k < 500 or k == 501} == {"block"}


def test_urls_without_rules_to_learn_from_are_allowed(spark):
    pages = spark.createDataFrame([(1, "http://a.net/"), (2, "http://a.org/")], "page_id long, url string")
    assert {r.verdict for r in url_filter.judge(pages, RULES).collect()} == {"allow"}
    assert url_filter.judge(pages.limit(0), RULES).isEmpty()


def test_raking_stays_finite_where_targets_contradict_each_other(spark):
    # German texts are exactly those of topic 2, but the two should get different shares.
    cells = [("a", "en", 0, 100), ("a", "en", 1, 100), ("a", "en", 3, 100), ("a", "de", 2, 300)]
    mix = mixing.rake(spark.createDataFrame(cells, "source string, lang string, topic int, tokens long"))
    factors = [*mix.langs.values(), *mix.topics.values()]
    assert all(1 / mixing.MOST <= f <= mixing.MOST for f in factors) and 0 < mix.scale < math.inf
    assert all(abs(m) < 0.06 for missed in mix.missed.values() for m in missed.values())
    assert not re.search("inf|nan", str(mix.sources.collect()))


def test_rare_languages_share_one_target(spark):
    cells = [("a", f"slip{k}", k % 2, 1) for k in range(3000)] + [("a", "en", 0, 100_000), ("b", "de", 1, 50_000)]
    mix = mixing.rake(spark.createDataFrame(cells, "source string, lang string, topic int, tokens long"))
    assert set(mix.langs) == {"en", "de", mixing.RARE}
