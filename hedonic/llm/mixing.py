"""Mixes a corpus to target shares of sources, languages and topics at once.

The tokens of every (source, language, topic) cell are raked: weights are fitted in turn to the target share of each
source, each language and each topic until all three hold together. Documents are then drawn with probabilities in
proportion to their cell's weight, so that a given share of all tokens stays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.functions.joins import bounded_broadcast
from hedonic.session import materialize

WORDS = r"[\x20\x09-\x0D]+"
#: Stands for all languages that are too rare for a target of their own.
RARE = "\x00rare"
#: Largest factor of a language or topic, and turns between them that follow one pass over the sources.
MOST, TURNS = 100.0, 10_000


def text_words(text: str) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), WORDS), lambda w: w != "")


def fit_topics(docs: DataFrame, *, topics: int = 8, terms: int = 256, text: str = "text") -> PipelineModel | None:
    """Groups of documents with similar words, fitted on all texts; None if no document has one.

    Equal texts count once, so a text with many copies does not make a topic of its own.
    """
    words = docs.where(F.col(text).isNotNull()).select(F.xxhash64(text).alias("h"), text_words(text).alias("words"))
    counting = HashingTF(numFeatures=terms, inputCol="words", outputCol="tf")
    # The counts are small beside the texts, and every pass of the fit reads them.
    counts = materialize(counting.transform(words).select("h", "tf").dropDuplicates(["h"]).select("tf"))
    if counts.isEmpty():
        return None
    stages = [IDF(inputCol="tf", outputCol="idf"), Normalizer(inputCol="idf", outputCol="v")]
    fitted = Pipeline(stages=[*stages, KMeans(k=topics, seed=7, maxIter=10, featuresCol="v", predictionCol="topic")]).fit(counts)
    counts.unpersist()
    return PipelineModel([counting, *fitted.stages])


def describe(docs: DataFrame, topics: PipelineModel | None, *, text: str = "text") -> DataFrame:
    """The rows with topic (int) and n_tokens (words); with no topic model, all have topic 0."""
    rows = docs.drop("topic", "n_tokens", "words", "tf", "idf", "v").withColumn("words", text_words(text))
    rows = topics.transform(rows) if topics else rows.withColumn("topic", F.lit(0))
    return rows.withColumn("n_tokens", F.size("words").cast("long")).drop("words", "tf", "idf", "v")


@dataclass(frozen=True)
class Mix:
    """Raked factors: one table row for each source, and one number for each language and topic.

    `missed` tells, for each language and topic, by how much its share differs from its target; sources meet theirs.
    """

    sources: DataFrame
    langs: dict[str, float]
    topics: dict[int, float]
    scale: float
    missed: dict[str, dict]


def _lookup(factors: dict, key: Column) -> Column:
    """The factor of a key; those that are not listed share that of `RARE`."""
    if not factors:
        return F.lit(0.0)
    return F.coalesce(F.create_map(*[F.lit(x) for pair in factors.items() for x in pair])[key], F.lit(factors.get(RARE, 0.0)))


def _name(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _fitted(table: np.ndarray, factors: tuple[np.ndarray, np.ndarray], wanted: tuple[np.ndarray, np.ndarray], tolerance: float) -> float:
    """Rakes a table of languages by topics in place, and returns by how much the first turn changed a factor."""
    first = None
    for _ in range(TURNS):
        worst = 0.0
        for axis in (0, 1):
            new = np.clip(factors[axis] * wanted[axis] / table.sum(axis=1 - axis), 1 / MOST, MOST)
            step = new / factors[axis]
            factors[axis][:] = new
            table *= step[:, None] if axis == 0 else step
            worst = max(worst, np.abs(step - 1).max())
        first = worst if first is None else first
        if worst < tolerance / 10:
            break
    return first


def rake(cells: DataFrame, *, power: float = 0.8, keep: float = 0.7, rounds: int = 30, tolerance: float = 1e-4) -> Mix:
    """Fits the factors to cells (source, lang, topic, tokens).

    The target share of a source, language or topic is its own share to the power of `power`, rescaled: below 1, large
    ones shrink and small ones grow. `keep` is the share of all tokens that the drawn documents should have. Languages
    with less than a thousandth of all tokens share one target, so a column full of slips stays manageable.

    Not all targets can always hold: a language and a topic that consist of the same documents can't have different
    shares. Factors therefore stay between 1 / `MOST` and `MOST`; what that leaves open is told in the result.

    Sources may be many, so each is one row that holds its languages and topics, and its factor follows from theirs
    within the row. A round returns only sums by language and topic.
    """
    total = cells.agg(F.sum("tokens")).first()[0]
    if not total:
        return Mix(cells.select("source", F.lit(0.0).alias("factor")).limit(0), {}, {}, 0.0, {"lang": {}, "topic": {}})
    common = [r[0] for r in cells.groupBy("lang").agg(F.sum("tokens").alias("n")).where(F.col("n") * 1000 >= total).collect()]
    cells = cells.withColumn("lang", F.when(F.col("lang").isin(common), F.col("lang")).otherwise(RARE)).groupBy("source", "lang", "topic").agg(F.sum("tokens").alias("tokens"))
    by_source = cells.groupBy("source").agg(F.collect_list(F.struct("lang", "topic", "tokens")).alias("cells"), F.sum("tokens").alias("own")).persist()
    powered = by_source.agg(F.sum(F.pow("own", F.lit(power)))).first()[0]
    names, wanted = [], []
    for column in ("lang", "topic"):
        sizes = sorted(map(tuple, by_source.select(F.explode("cells").alias("x")).groupBy(f"x.{column}").agg(F.sum("x.tokens")).collect()))
        names.append([x for x, _ in sizes])
        target = np.array([float(n) ** power for _, n in sizes])
        wanted.append(target / target.sum())
    factors = tuple(np.ones(len(x)) for x in names)
    known = lambda k: dict(zip(names[k], factors[k].tolist(), strict=True))

    def weighted() -> DataFrame:
        """Cells with the weight that the present factors give them; target shares of sources hold exactly."""
        inner = lambda x: _lookup(known(0), x["lang"]) * _lookup(known(1), x["topic"])
        base = F.aggregate("cells", F.lit(0.0), lambda a, x: a + x["tokens"] * inner(x))
        factor = F.pow("own", F.lit(power)) / F.lit(powered) / base
        rows = by_source.select("source", factor.alias("factor"), F.explode("cells").alias("x"))
        return rows.select("source", "factor", "x.*", (F.col("factor") * inner(F.col("x"))).alias("weight"))

    for _ in range(rounds):
        table = np.zeros([len(x) for x in names])
        for lang, topic, share in weighted().groupBy("lang", "topic").agg(F.sum(F.col("tokens") * F.col("weight"))).collect():
            table[names[0].index(lang), names[1].index(topic)] = share
        missed = {c: dict(zip(names[k], (table.sum(axis=1 - k) - wanted[k]).tolist(), strict=True)) for k, c in enumerate(("lang", "topic"))}
        if _fitted(table, factors, wanted, tolerance) < tolerance:
            break

    # Probabilities end at 1: what such cells can't give, the others do.
    cells_now, full, scale = weighted().select("tokens", "weight").persist(), -1.0, keep * total
    while True:
        capped, rest = cells_now.agg(F.sum(F.when(F.col("weight") * scale >= 1, F.col("tokens")).otherwise(0)), F.sum(F.when(F.col("weight") * scale < 1, F.col("tokens") * F.col("weight")).otherwise(0.0))).first()
        if capped <= full or not rest:
            break
        full, scale = capped, max(scale, (keep * total - capped) / rest)
    cells_now.unpersist()
    sources = materialize(weighted().groupBy("source").agg(F.max("factor").alias("factor")))
    by_source.unpersist()
    return Mix(sources, known(0), known(1), scale, missed)


def draw(described: DataFrame, mix: Mix, *, key: str = "doc_id", seed: int = 11) -> DataFrame:
    """The rows of `describe` with probability and sampled.

    The draw is a hash of the key, so a rerun picks the same rows, and rows with equal keys share their fate. Texts
    without a word have no tokens to weigh and are never drawn. Null sources and languages count as one of their own.
    """
    factors = mix.sources.select(F.col("source").alias("__source"), F.col("factor").alias("__factor"))
    factors = bounded_broadcast(factors, 64)  # one source may hold a third of all rows
    rows = described.withColumn("__name", _name("source")).join(factors, F.col("__name") == F.col("__source"), "left")
    weight = F.coalesce("__factor", F.lit(0.0)) * _lookup(mix.langs, _name("lang")) * _lookup(mix.topics, F.col("topic"))
    chance = F.when(F.col("n_tokens") > 0, F.least(F.lit(1.0), weight * F.lit(mix.scale))).otherwise(0.0)
    number = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 11) / F.lit(float(1 << 53))
    return rows.withColumn("probability", chance).withColumn("sampled", number < F.col("probability")).drop("__name", "__source", "__factor")


def token_cells(described: DataFrame) -> DataFrame:
    return described.where("n_tokens > 0").groupBy(_name("source").alias("source"), _name("lang").alias("lang"), "topic").agg(F.sum("n_tokens").alias("tokens"))
