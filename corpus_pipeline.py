"""Prepares a corpus for training: from raw documents to token ids, in five stages.

Every stage takes what the one before kept, as a table with the columns of `documents`, and returns such a table; the
last returns token ids instead. `run` writes each stage's result as Parquet and hands on what it reads back, so a lost
executor costs one stage's work at most.

Further columns of any name pass through all stages but the last. An empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.joins import bounded_broadcast
from hedonic.llm import bpe, mixing, quality_rules, secret_scan, similar_sets
from hedonic.llm.jobs import read_table, tokenizer_file
from hedonic.session import run_folder


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out the documents that the quality rules reject; the rules are learned from the labelled ones.

    Null and empty texts have too few words and go. Repeated rows share their fate; without labels, only the fixed
    limits on words and repetition count.
    """
    rules = quality_rules.learn(quality_rules.labelled_counts(docs, read_table(spark, sf_dir, "labels")))
    return quality_rules.judge(docs.select(F.struct("*").alias("row"), "text"), rules).where("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, that of the smallest id, of each group with similar word shingles.

    Ids may repeat, so a document is told by its id and text; of rows equal in both, one stays. Null, empty and blank
    texts have no copies.
    """
    classes = similar_sets.similar_classes(docs, run_folder(spark, "shingles")).checkpoint()
    copies = classes.where("NOT (doc_id <=> class_id AND text_hash = class_hash)").select(F.col("doc_id").alias("__copy"), F.col("text_hash").alias("__hash")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("__copy")) & (F.xxhash64("text") == F.col("__hash"))
    kept = docs.join(bounded_broadcast(copies, 24), same, "left_anti")
    repeated = classes.count() > classes.select("doc_id").distinct().count()
    return kept.dropDuplicates(["doc_id", "text"]) if repeated else kept


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets and linked parts of credentials in the texts; every row stays.

    n_chars is counted anew, and kept where the text is null.
    """
    masked = secret_scan.redact(docs)
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws documents so that sources, languages and topics come to their target shares.

    Null sources and languages count as one of their own. Texts without a word are never drawn; rows with equal ids
    share their fate where source, language and topic agree.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", "lang", "text")
    described = mixing.describe(rows, mixing.fit_topics(docs))
    cells = mixing.token_cells(described).checkpoint()
    return mixing.draw(described, mixing.rake(cells)).where("sampled").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, n_tokens and ids of every row; null and empty texts have no ids."""
    return bpe.encode(docs, tokenizer_file()).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", drop_poor_documents),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", balance_sources),
    ("BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table `documents` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
