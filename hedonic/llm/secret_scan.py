"""Finds secrets in whole texts, and links the weak parts of credentials that stand near one another.

Strong patterns (a secret assigned to a telling name, a cloud access identifier, a long hexadecimal run) are reported
wherever they stand. An account name, a value that only looks like a secret, or an endpoint means little by itself:
such weak parts are reported only when an identifier and a secret stand within the same scope, a span of characters
around them. The parts meet in an interval join on (text, cell of the scope's width), whose inner side holds one row
for each cell, so many parts in one text never make pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.llm.measured import measured_broadcast
from hedonic.session import materialize

#: Kind, pattern, group whose length counts, and the characters that it needs. Order breaks ties between spans.
STRONG = (
    ("assign", r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: A weak part's name starts a word or follows an underscore, as in DB_USER, and may end with a quote, as in JSON.
IDENTIFIER = r"""(?:\b|(?<=_))(?:user|user_?name|login|account|client_?id|access_?key_?id)["']?\x20*[:=]"""
VALUE = r"""(?:\b|(?<=_))(?:pass|passphrase|pwd|(?:(?:secret_?)?access_?|private_?|account_?)?key|auth|credentials?|signature)["']?\x20*[:=]"""
WEAK = (
    ("identifier", rf"""(?i:{IDENTIFIER}\x20*["']?)([A-Za-z0-9_.@-]+)""", 1, 3),
    ("value", rf"""(?i:{VALUE}\x20*["']?)([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("endpoint", r"""\b[A-Za-z][A-Za-z0-9+.-]{1,20}://[A-Za-z0-9_.-]+(?::[0-9]+)?""", 0, 8),
)
#: What a text must hold for any pattern to match: one quick scan spares most texts the others.
HINT = rf"""AKIA|[0-9a-f]{{32}}|(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|(?i:{VALUE})"""
KINDS = [kind for kind, *_ in (*STRONG, *WEAK)]
IDENTIFIERS, SECRETS = ("access", "identifier"), ("assign", "hex", "value")
#: Characters between the starts of parts that belong to one credential.
SCOPE = 300


def _pieces(number: int, pattern: str, group: int, least: int) -> Column:
    """Array of a pattern's matches in __text, each with the length of what stands between it and the one before."""
    text, expression = F.col("__text"), F.lit(pattern)
    between = F.split(text, pattern, -1)
    cut = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, expression, F.lit(0)).alias("hit"), F.regexp_extract_all(text, expression, F.lit(group)).alias("part"))

    def piece(x: Column, k: Column) -> Column:
        enough = F.length(x["part"]) >= least
        return F.struct(F.lit(number).alias("kind"), k.alias("k"), F.length(x["gap"]).alias("gap"), F.length(x["hit"]).alias("hit"), enough.alias("enough"))

    return F.transform(cut, piece)


def _found(rows: DataFrame) -> DataFrame:
    """__id, kind (position in KINDS), start and stop of every match long enough, by code point, stop exclusive."""
    lists = [_pieces(number, *of[1:]) for number, of in enumerate((*STRONG, *WEAK))]
    parts = rows.where(F.col("__text").rlike(HINT)).select("__id", F.explode(F.concat(*lists)).alias("x")).select("__id", "x.*")
    parts = parts.where("hit IS NOT NULL").dropDuplicates(["__id", "kind", "k"])  # equal rows count once
    stop = F.expr("sum(gap + hit) OVER (PARTITION BY __id, kind ORDER BY k)")
    return parts.withColumn("stop", stop).where("enough").select("__id", "kind", (F.col("stop") - F.col("hit")).alias("start"), "stop")


def _linked(found: DataFrame, scope: int) -> DataFrame:
    """The weak parts with both an identifier and a secret in scope: starting at most `scope` characters away."""
    role = lambda kinds: F.col("kind").isin([KINDS.index(k) for k in kinds])
    cells = found.groupBy("__id", F.floor(F.col("start") / scope).alias("cell")).agg(*[
        f(F.when(role(kinds), F.col("start"))).alias(f"{name}_{side}") for name, kinds in (("id", IDENTIFIERS), ("secret", SECRETS)) for side, f in (("first", F.min), ("last", F.max))
    ])
    weak = found.where(F.col("kind") >= len(STRONG))
    reach = F.sequence(F.floor((F.col("start") - scope) / scope), F.floor((F.col("start") + scope) / scope))
    near = weak.withColumn("cell", F.explode(reach)).join(cells, ["__id", "cell"])
    # The scope covers each cell from one end at least, so the first and last start in it tell all.
    inside = lambda name: F.max(F.expr(f"{name}_last >= start - {scope} AND {name}_first <= start + {scope}"))
    both = near.groupBy("__id", "kind", "start", "stop").agg(inside("id").alias("with_id"), inside("secret").alias("with_secret"))
    return both.where("with_id AND with_secret").select("__id", "kind", "start", "stop")


def scan(docs: DataFrame, *, key: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """key, text hash and spans of every row: an array of (start, kind, stop), by start and then kind, empty if there
    are none. `strong` holds those that the strong patterns found, `spans` the linked weak parts as well.

    A null text counts as empty. Equal rows have equal results.
    """
    named = F.struct(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("hash"))
    rows = docs.select(named.alias("__id"), F.col(text).alias("__text"))
    found = materialize(_found(rows.where("__text IS NOT NULL")))  # few, and the patterns run once
    every = found.where(F.col("kind") < len(STRONG)).unionByName(_linked(found, scope))
    span = F.struct("start", "kind", "stop")
    listed = every.groupBy("__id").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,kind:int,stop:bigint>>")
    ids = rows.select("__id")
    joined = ids.join(listed.withColumnRenamed("__id", "__other"), F.col("__id").eqNullSafe(F.col("__other")), "left")
    spans = F.coalesce("spans", none)
    return joined.select(F.col("__id.key").alias(key), F.col("__id.hash").alias("text_hash"), F.filter(spans, lambda x: x["kind"] < len(STRONG)).alias("strong"), spans.alias("spans"))


def written(spans: str) -> Column:
    """Spans as text: kind:start:stop, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"], x["stop"])), ",")


def redact(docs: DataFrame, *, mask: str = "[SECRET]", key: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """The rows with every found span of their text replaced by `mask`; overlapping spans are replaced together."""
    found = scan(docs, key=key, text=text, scope=scope).where("size(spans) > 0").dropDuplicates([key, "text_hash"])
    # Text from the end of all spans so far to the start of the next one stays.
    cut = F.expr("aggregate(spans, struct(0L AS upto, CAST(array() AS array<struct<a:bigint,n:bigint>>) AS kept), (s, x) -> struct("
                 "greatest(s.upto, x.stop) AS upto, CASE WHEN x.start > s.upto OR size(s.kept) = 0 THEN array_append(s.kept, struct(s.upto AS a, x.start - s.upto AS n)) ELSE s.kept END AS kept))")
    cuts = found.select(F.col(key).alias("__key"), F.col("text_hash").alias("__hash"), cut.alias("__cut"))
    same = F.col(key).eqNullSafe(F.col("__key")) & (F.xxhash64(F.col(text)) == F.col("__hash"))
    joined = docs.join(measured_broadcast(cuts, "__cut.kept", item_bytes=32), same, "left")
    pieces = F.transform("__cut.kept", lambda x: F.substring(F.col(text), x["a"].cast("int") + 1, x["n"].cast("int")))
    clean = F.concat(F.array_join(pieces, mask), F.lit(mask), F.substring(F.col(text), F.col("__cut.upto").cast("int") + 1, F.lit(2**31 - 1)))
    return joined.withColumn(text, F.when(F.col("__cut").isNotNull(), clean).otherwise(F.col(text))).select(*docs.columns)
