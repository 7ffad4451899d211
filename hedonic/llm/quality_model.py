"""Scores documents for quality with a factorisation machine.

Hashed words, the structure of the text and its length are features; besides a weight of its own, each feature has a
short vector, and every pair of features that a text has adds the product of theirs. The sum over all pairs equals half
of the square of the vectors' sum less the sum of their squares, so scoring takes time in proportion to a text's words.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.llm.mixing import text_words

#: Most of a text, in which no pattern of STRUCTURE finds anything.
PLAIN = "[a-z ]+"
#: Shares of a text's characters, and its length on a scale that ends at 1 for 20,000 words.
STRUCTURE = {
    "symbols": r"[#*$%&|<>]",
    "marks": r"[!?]",
    "capitals": r"\p{Lu}",
    "digits": r"[0-9]",
}


def _features(docs: DataFrame, text: str) -> DataFrame:
    """The rows with words and structure columns, whose names start with two underscores."""
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.withColumn("__text", whole).withColumns({"__words": text_words("__text"), "__marked": F.regexp_replace("__text", PLAIN, "")})
    size = F.greatest(F.length("__text"), F.lit(1))
    share = lambda pattern: (F.length("__marked") - F.length(F.regexp_replace("__marked", pattern, ""))) / size
    words = F.size("__words")
    repeated = 1 - F.size(F.array_distinct("__words")) / F.greatest(words, F.lit(1))
    columns = {f"__{name}": F.least(F.lit(1.0), share(pattern) * 5) for name, pattern in STRUCTURE.items()}
    return rows.withColumns(columns | {"__repeated": repeated.cast("double"), "__length": F.least(F.lit(1.0), F.log1p(words) / 10)}).drop("__marked")


def fit(labelled: DataFrame, *, label: str = "quality", text: str = "text", terms: int = 512, factors: int = 4) -> PipelineModel | None:
    """A model of the label, 0 or 1, from texts; None unless both occur."""
    rows = _features(labelled.where(F.col(label).isin(0, 1)), text).withColumn("__label", F.col(label).cast("double")).persist()
    if rows.select("__label").distinct().count() < 2:
        return None
    stages = [
        HashingTF(numFeatures=terms, inputCol="__words", outputCol="__tf"),
        Normalizer(inputCol="__tf", outputCol="__shares"),
        VectorAssembler(inputCols=["__shares", *[f"__{name}" for name in STRUCTURE], "__repeated", "__length"], outputCol="__features"),
        FMClassifier(featuresCol="__features", labelCol="__label", factorSize=factors, maxIter=80, stepSize=0.1, regParam=1e-4, seed=3, probabilityCol="__probability", rawPredictionCol="__raw", predictionCol="__prediction"),
    ]
    model = Pipeline(stages=stages).fit(rows)
    rows.unpersist()
    return model


def score(docs: DataFrame, model: PipelineModel | None, *, text: str = "text") -> DataFrame:
    """The rows with score, the chance of label 1, and predicted (1 from 0.5 on). Null texts count as empty; without a
    model every score is 0.5."""
    if model is None:
        rows = docs.withColumn("score", F.lit(0.5))
    else:
        found: Column = vector_to_array("__probability")[1]
        rows = model.transform(_features(docs.drop("score", "predicted"), text)).withColumn("score", found)
    rows = rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    return rows.drop(*[c for c in rows.columns if c.startswith("__")])


def held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept from learning: a third of all rows, by a checksum of the key."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, *, sample: int = 20_000, key: str = "doc_id") -> DataFrame:
    """Text and quality of at most `sample` labelled rows out of those not held out, chosen by a hash of their keys."""
    known = labels.where(~held_out(key)).where("quality IS NOT NULL").select(key, "quality")
    return docs.select(key, "text").join(F.broadcast(known.orderBy(F.xxhash64(key), key).limit(sample)), key)
