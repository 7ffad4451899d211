"""Decides which URLs to keep: by rules for hosts and paths, and by a character language model where none applies.

The URLs that rules allow and those that they block train one model each, of the next character given those before it.
Its order varies: long contexts are trusted as far as they were seen, and shorter ones fill in for the rest
(interpolated by the number of different characters that followed a context). What remains is judged by the mean
log-likelihood ratio of both models over its characters, against a cut that was calibrated on URLs held out for it.

A character's ratio is stored as a sum over contexts of growing length, each adding what it changes. A URL's score is
then a plain sum over those of its grams that the model knows, so scoring is a join and one aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hedonic.functions.joins import bounded_broadcast
from hedonic.session import materialize

#: Characters before one that may tell it, and characters cut from a long URL at once.
CONTEXT, PIECE = 4, 512
#: What stands before and after every URL.
START, END = "\x02", "\x03"
#: One in so many allowed or blocked URLs is held out to calibrate the cut.
HELD_OUT = 8


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host and its subdomains, for paths that start with `path`."""

    allow: bool
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def parts(url: str) -> list[Column]:
    """host and path of a URL; both are empty if it is null or has no `://`."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", k), F.lit(""))
    return [F.translate(part(1), ascii_uppercase, ascii_lowercase).alias("host"), part(2).alias("path")]


def match(rules: Sequence[Rule]) -> Column:
    """rule and allow of the longest rule that fits host and path; null if none does.

    Of rules of equal length, the one with the longer host wins. The rules become one expression, which suits some
    hundred of them.
    """
    found = F.lit(None).cast("struct<rule:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host), r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.allow).alias("allow"))).otherwise(found)
    return found


def _grams(rows: DataFrame, context: int) -> DataFrame:
    """The columns of `rows` but text, and gram: each character of the text, and its end, with 0 to `context` before it."""
    others = [c for c in rows.columns if c != "text"]
    padded = F.concat(F.lit(START * context), F.col("text"), F.lit(END))
    cut = rows.withColumn("text", padded).withColumn("from", F.explode(F.sequence(F.lit(context), F.length("text") - 1, F.lit(PIECE))))
    cut = cut.withColumn("text", F.expr(f"substring(text, from - {context} + 1, {PIECE + context})"))
    at = F.explode(F.sequence(F.lit(context + 1), F.length("text"))).alias("at")
    windows = cut.select(*others, "text", at).select(*others, F.expr(f"substring(text, at - {context}, {context + 1})").alias("window"))
    return windows.select(*others, F.explode(F.array(*[F.substring("window", context + 1 - k, k + 1) for k in range(context + 1)])).alias("gram"))


def _ratios(counts: DataFrame, context: int) -> DataFrame:
    """gram and delta, from gram, allowed and blocked (how often it occurs in each).

    The deltas of all grams in a text add up to its log-likelihood ratio. A gram's delta is what it changes against
    shorter contexts, and what it does, as the context of the next character, to characters never seen after it.
    """
    table = known = None
    for order in range(context + 1):
        before = F.expr(f"substring(gram, 1, {order})")
        rows = counts.where(F.length("gram") == order + 1).withColumn("before", before)
        if order:
            shorter = known.select(F.col("gram").alias("tail"), F.col("p_allowed").alias("q_allowed"), F.col("p_blocked").alias("q_blocked"))
            rows = rows.withColumn("tail", F.expr("substring(gram, 2)")).join(shorter, "tail")
        else:  # before any is seen, all bytes are as likely
            rows = rows.withColumns({"q_allowed": F.lit(1 / 256), "q_blocked": F.lit(1 / 256)})
        new, within = {}, Window.partitionBy("before")
        for name in ("allowed", "blocked"):
            seen, kinds = F.sum(name).over(within), F.count(F.when(F.col(name) > 0, 1)).over(within)
            new[f"rest_{name}"] = F.when(seen > 0, kinds / (seen + kinds)).otherwise(1.0)
            new[f"p_{name}"] = F.when(seen > 0, (F.col(name) + kinds * F.col(f"q_{name}")) / (seen + kinds)).otherwise(F.col(f"q_{name}"))
        ratio = lambda x: F.log(F.col(f"{x}_allowed") / F.col(f"{x}_blocked"))
        known = materialize(rows.withColumns(new).withColumn("rest", ratio("rest")).select("gram", "before", "rest", (ratio("p") - ratio("q") - F.col("rest")).alias("delta"), "p_allowed", "p_blocked"))
        both = known.select("gram", "delta").union(known.groupBy("before").agg(F.first("rest")))
        table = both if table is None else table.union(both)
    return table.groupBy("gram").agg(F.sum("delta").alias("delta"))


def _scored(rows: DataFrame, ratios: DataFrame, context: int) -> DataFrame:
    """id and score of rows (id, text): the mean log-likelihood ratio of a character, above 0 if like allowed ones."""
    table = bounded_broadcast(ratios, 48)
    # No character stands before a text's first one, so these contexts are no grams of it.
    opening = dict(map(tuple, table.where(F.col("gram").isin([START * k for k in range(context + 1)])).collect()))
    each = opening.pop("", 0.0)
    sums = _grams(rows, context).join(table, "gram").groupBy("id").agg(F.sum("delta").alias("sum"))
    total = F.coalesce("sum", F.lit(0.0)) + F.lit(float(sum(opening.values())))
    return rows.join(sums, "id", "left").select("id", (total / (F.length("text") + 1) + F.lit(each)).alias("score"))


def _calibrated(scores: DataFrame) -> float:
    """The cut that tells allowed and blocked URLs (score, allow) best, both kinds weighing the same."""
    bins = scores.groupBy(F.floor(F.col("score") * 100).alias("bin")).agg(F.count(F.when(F.col("allow"), 1)).alias("yes"), F.count(F.when(~F.col("allow"), 1)).alias("no"))
    bins = sorted(map(tuple, bins.collect()))  # mean ratios of characters span some thousand bins at most
    yes, no = (sum(b[k] for b in bins) for k in (1, 2))
    if not yes or not no:
        return 0.0
    best, low, high, below_yes, below_no = -1.0, 0.0, 0.0, 0, 0
    for at, (bin_, own_yes, own_no) in enumerate([*bins, (None, 0, 0)]):
        right = (yes - below_yes) / yes + below_no / no
        edges = (bins[at - 1][0] + 1 if at else bins[0][0]), (bin_ if bin_ is not None else bins[-1][0] + 1)
        if right > best:
            best, (low, high) = right, edges
        below_yes, below_no = below_yes + own_yes, below_no + own_no
    return (low + high) / 200


def judge(pages: DataFrame, rules: Sequence[Rule], *, key: str = "page_id", url: str = "url", context: int = CONTEXT) -> DataFrame:
    """key, host, path, rule, verdict (allow or block) and score of every row.

    The longest fitting rule decides; rule is its host and path. Where none fits, rule is null and the language model
    decides by score, which is null elsewhere. It is trained on all URLs that rules decide. If they allow none, or block
    none, it has nothing to compare: its scores are 0 and all it judges is allowed. Repeated rows count as often as they
    occur, and rows with equal URLs share their verdict. A null URL has neither host nor path and is judged like an
    empty text.
    """
    cut = pages.select(F.col(key).alias("key"), *parts(url)).withColumn("match", match(rules))
    # Each distinct URL is looked at once; query strings and fragments don't count.
    urls = cut.groupBy("host", "path").agg(F.count("*").alias("times"), F.first("match.allow").alias("allow"))
    urls = materialize(urls.select(F.struct("host", "path").alias("id"), F.concat("host", "path").alias("text"), "times", "allow"))
    held = F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("times"))), F.lit(0))
    decided = urls.where("allow IS NOT NULL").withColumn("held", held)
    allow = F.col("allow")
    counts = materialize(_grams(decided.select("text", "times", "allow", "held"), context).groupBy("gram").agg(
        total(allow).alias("allowed"), total(~allow).alias("blocked"), total(allow & ~F.col("held")).alias("allowed_fit"), total(~allow & ~F.col("held")).alias("blocked_fit")
    ))
    sides = decided.groupBy().agg(*[F.count(F.when(x, 1)) for x in (allow & ~F.col("held"), ~allow & ~F.col("held"))]).first()
    open_ = urls.where("allow IS NULL").select("id", "text")
    if all(sides):
        fit = counts.select("gram", F.col("allowed_fit").alias("allowed"), F.col("blocked_fit").alias("blocked")).where("allowed + blocked > 0")
        sample = decided.where("held")
        threshold = _calibrated(_scored(sample.select("id", "text"), _ratios(fit, context), context).join(sample.select("id", "allow"), "id"))
        scores = _scored(open_, _ratios(counts.select("gram", "allowed", "blocked"), context), context)
    else:
        threshold, scores = 0.0, open_.select("id", F.lit(0.0).alias("score"))
    scores = bounded_broadcast(scores.select(F.col("id.host").alias("host"), F.col("id.path").alias("path"), "score"), 128)
    passed = F.coalesce("match.allow", F.col("score") >= threshold)
    return cut.join(scores, ["host", "path"], "left").select(F.col("key").alias(key), "host", "path", "match.rule", F.when(passed, "allow").otherwise("block").alias("verdict"), "score")
