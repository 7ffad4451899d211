"""Quality rules learned as an ordered list of readable threshold conditions.

Counts taken from each whole text (words, symbols, repeated lines and phrases, capitals) are compared with thresholds.
A list of rules is learned from labelled documents by sequential covering: grow a conjunction of thresholds that picks
out low-quality documents, prune it on rows held back for that, keep it if it is precise there, take away what it
covers, and go on. The result is an ordered conditional expression, evaluated inside Spark like any other column.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words.
BLANK = r"[\x20\x09-\x0D]"
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
#: A rule's conditions compare these shares, each computed from the counts of `text_counts`.
MEASURES = {
    "symbols_per_word": "n_symbols / n_words",
    "chars_per_word": "word_chars / n_words",
    "duplicate_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "capitals": "n_capitals / word_chars",
    "exclamations": "n_exclaims / n_words",
    "words_per_line": "n_words / n_lines",
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclaims")


def text_counts(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """The rows with the columns of COUNTS added, and without those of that name that they had.

    n_words: words between white space; word_chars: characters in them; n_symbols: characters out of # * $ % & | < >;
    n_lines: lines with a word; n_dup_lines: those equal to an earlier line; n_repeat_words: words inside a window of
    three words that occurs at least twice; n_capitals: letters A to Z; n_exclaims: exclamation marks. A null text
    counts like an empty one, all zero.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    removed = lambda pattern: F.length("__t") - F.length(F.regexp_replace("__t", pattern, ""))
    rows = docs.drop(*COUNTS).withColumn("__t", whole)
    rows = rows.withColumns({
        "__words": F.filter(F.split("__t", BLANK + "+"), lambda w: w != ""),
        "__lines": F.filter(F.split("__t", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != ""),
        "n_symbols": removed(SYMBOLS).cast("long"),
        "n_capitals": removed("[A-Z]").cast("long"),
        "n_exclaims": (F.length("__t") - F.length(F.replace("__t", F.lit("!"), F.lit("")))).cast("long"),
    }).drop("__t")
    windows = "transform(sequence(0, size(__words) - 3), i -> xxhash64(__words[i], __words[i + 1], __words[i + 2]))"
    rows = rows.withColumns({
        "__windows": F.expr(f"CASE WHEN size(__words) >= 3 THEN {windows} ELSE array() END"),
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
    }).drop("__words", "__lines")
    # Equal windows stand side by side once sorted; only texts that have some are sorted.
    ordered = "array_sort(transform(__windows, (h, i) -> struct(h, i)))"
    rows = rows.withColumn("__ordered", F.expr(f"CASE WHEN size(array_distinct(__windows)) < size(__windows) THEN {ordered} END")).drop("__windows")
    twice = "k > 0 AND __ordered[k - 1].h = x.h OR k < size(__ordered) - 1 AND __ordered[k + 1].h = x.h"
    rows = rows.withColumn("__at", F.expr(f"array_sort(transform(filter(__ordered, (x, k) -> {twice}), x -> x.i))")).drop("__ordered")
    covered = "aggregate(__at, struct(0L AS n, -3 AS last), (a, i) -> struct(a.n + least(3, i - a.last) AS n, i AS last), a -> a.n)"
    # Spark may not move a filter on the counts below this column, where it would split the text anew for every word.
    here = F.when(F.spark_partition_id() < 0, 1).otherwise(0).cast("long")
    return rows.withColumn("n_repeat_words", F.coalesce(F.expr(covered), F.lit(0).cast("long")) + here).drop("__at")


@dataclass(frozen=True)
class Condition:
    """measure > threshold if `above`, else measure <= threshold."""

    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.coalesce(F.expr(MEASURES[self.measure].replace("/", "/ nullif(") + ", 0)"), F.lit(0.0))
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    found = F.lit(True)
    for condition in rule:
        found = found & condition.column()
    return found


def first_match(rules: list[Rule]) -> Column:
    """Number of the first rule that rejects a row of counts, from 1; null if none does."""
    found = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        found = F.when(covers(rules[number - 1]), F.lit(number)).otherwise(found)
    return found


def _tally(rows: DataFrame, thresholds: dict[str, list[float]]) -> dict[Condition, tuple[int, int]]:
    """Bad and good rows that each possible condition covers, from one small table of counts by interval.

    Each measure's column holds the number of its thresholds that the row's value exceeds.
    """
    cells = F.array(*[F.struct(F.lit(m).alias("m"), F.col(m).alias("cell")) for m in thresholds])
    counted = rows.select("bad", F.explode(cells).alias("c")).groupBy("c.m", "c.cell").agg(F.sum("bad"), F.sum(1 - F.col("bad"))).collect()
    found = {}
    for measure, cuts in thresholds.items():
        own = {cell: (bad, good) for m, cell, bad, good in counted if m == measure}
        for k, cut in enumerate(cuts):
            for above in (True, False):
                inside = [v for cell, v in own.items() if (cell > k) == above]
                found[Condition(measure, above, cut)] = (sum(b for b, _ in inside), sum(g for _, g in inside))
    return found


def learn(
    labelled: DataFrame, *, label: str = "quality", max_rules: int = 8, max_conditions: int = 3, cuts: int = 24, least_precision: float = 0.9, least_rows: int = 5
) -> list[Rule]:
    """Rules that reject rows labelled 0, from rows with the counts of `text_counts` and a label of 0 or 1.

    A rule is kept if, on the third of rows held back for pruning, it covers at least one labelled 0 and at least
    `least_precision` of what it covers is. With no labelled rows, or none labelled 0, there are no rules.
    """
    measures = {m: F.coalesce(F.expr(e.replace("/", "/ nullif(") + ", 0)"), F.lit(0.0)).alias(m) for m, e in MEASURES.items()}
    rows = labelled.where(F.col(label).isin(0, 1)).select((1 - F.col(label)).cast("long").alias("bad"), (F.pmod(F.xxhash64(*COUNTS), F.lit(3)) == 0).alias("held"), *measures.values())
    rows = rows.persist()
    found = rows.where("bad = 1").select(*[F.percentile_approx(m, [(k + 0.5) / cuts for k in range(cuts)], 1000).alias(m) for m in MEASURES]).first()
    every = rows.select(*[F.percentile_approx(m, [(k + 0.5) / cuts for k in range(cuts)], 1000).alias(m) for m in MEASURES]).first()
    seen = {m: sorted({*(found[m] or []), *(every[m] or [])}) for m in MEASURES}
    thresholds = {m: [(a + b) / 2 for a, b in zip(x, x[1:], strict=False)] for m, x in seen.items()}  # as far from either side as can be
    # Each value meets the thresholds once; all later queries are short ones over small numbers.
    exceeded = lambda m: F.size(F.filter(F.lit(thresholds[m]), lambda x: x < F.col(m))) if thresholds[m] else F.lit(0)
    placed = rows.select("bad", "held", *[exceeded(m).alias(m) for m in MEASURES]).persist()
    as_column = lambda rule: F.expr(" AND ".join(["true", *[f"{c.measure} {'>' if c.above else '<='} {thresholds[c.measure].index(c.threshold)}" for c in rule]]))
    rules: list[Rule] = []
    left = placed
    while len(rules) < max_rules and any(thresholds.values()):
        rule: Rule = ()
        growing = left.where("NOT held")
        bad, good = growing.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum(1 - F.col("bad")), F.lit(0))).first()
        while bad >= least_rows and good and len(rule) < max_conditions:
            before = math.log2(bad / (bad + good))
            gain = lambda v: v[0] * (math.log2(v[0] / (v[0] + v[1])) - before) if v[0] else 0.0
            best, (b, g) = max(_tally(growing.where(as_column(rule)), thresholds).items(), key=lambda x: (gain(x[1]), str(x[0])))
            if gain((b, g)) <= 0:
                break
            rule, bad, good = (*rule, best), b, g
        if not rule:
            break
        # Prune: of the rule and its shorter beginnings, the one that is best on rows that it hasn't seen.
        held = left.where("held")
        shorter = [rule[:n] for n in range(1, len(rule) + 1)]
        counts = held.agg(*[F.coalesce(F.sum(F.when(as_column(r), x)), F.lit(0)) for r in shorter for x in (F.col("bad"), 1 - F.col("bad"))]).first()
        scored = [((b - g) / (b + g) if b + g else -1.0, b, r) for r, b, g in zip(shorter, counts[::2], counts[1::2], strict=True)]
        worth, covered, rule = max(scored, key=lambda x: x[:2])
        if not covered or (worth + 1) / 2 < least_precision:
            break
        rules.append(rule)
        left = left.where(~as_column(rule))
    placed.unpersist()
    rows.unpersist()
    return rules


def labelled_counts(docs: DataFrame, labels: DataFrame, *, sample: int = 20_000, key: str = "doc_id") -> DataFrame:
    """Counts and label of at most `sample` labelled documents, chosen by a hash of their keys."""
    chosen = labels.select(key, "quality").where("quality IS NOT NULL").orderBy(F.xxhash64(key), key).limit(sample)
    return text_counts(docs.select(key, "text").join(F.broadcast(chosen), key))


def judge(docs: DataFrame, rules: list[Rule], *, least_words: int = 50, most_repeated: int = 50) -> DataFrame:
    """The rows with their counts, base_failed, rule and kept.

    base_failed: under `least_words` words, or more than `most_repeated` percent of them in repeated windows. rule:
    number of the first learned rule that rejects the row, if any does. kept: neither happened.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    rows = text_counts(docs).withColumn("base_failed", failed).withColumn("rule", first_match(rules))
    return rows.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
