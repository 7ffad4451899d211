"""Ready-to-run jobs over the tables of a training corpus; each takes a session and the tables' folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.llm import bpe, metric_tree, mixing, quality_model, quality_rules, repeats, secret_scan, shard_table, similar_sets, token_files, url_filter
from hedonic.session import run_folder

#: Shards of the production corpus.
SHARDS = tuple(f"shard-{n:03d}" for n in range(256))
#: Where crawled pages are wanted, and where not.
URL_RULES = (
    url_filter.Rule(True, "org"),
    url_filter.Rule(False, "example.org", "/es/"),
    url_filter.Rule(False, "example.org", "/en/1"),
    url_filter.Rule(True, "com", "/fr/"),
    url_filter.Rule(False, "com", "/de/"),
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that stand elsewhere too, and its text.

    Where a cut goes through a character, the text has a replacement character.
    """
    found = repeats.remove_repeats(read_table(spark, sf_dir, "documents"), run_folder(spark, "anchors"), content=True)
    return found.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests of both."""
    return bpe.round_trip(read_table(spark, sf_dir, "documents"), tokenizer_file())


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's class of near copies and its number of links to others."""
    classes = similar_sets.similar_classes(read_table(spark, sf_dir, "documents"), run_folder(spark, "shingles"))
    return classes.select("doc_id", "class_id", "n_links")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of every document's text and whether the quality rules, learned from the labels, keep it."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    rules = quality_rules.learn(quality_rules.labelled_counts(docs, labels))
    judged = quality_rules.judge(docs.select("doc_id", "text"), rules)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds secrets: counts by strong pattern, their digest, and all spans."""
    found = secret_scan.scan(read_table(spark, sf_dir, "documents"))
    count = lambda kind: F.size(F.filter("strong", lambda x: x["kind"] == secret_scan.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    digest = F.sha2(secret_scan.written("strong"), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), digest, secret_scan.written("spans").alias("spans"))


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the corpus as token-id files and reads them back: each document's place and a checksum of its ids."""
    path = run_folder(spark, "token-files")
    token_files.write(read_table(spark, sf_dir, "documents"), path, tokenizer_file(), end_id=0)
    return token_files.read(spark, path, digest=True)


def shard_placement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents to their shards and tells where each one is."""
    path = run_folder(spark, "shards")
    shard_table.write_shards(read_table(spark, sf_dir, "documents"), path, SHARDS)
    return spark.read.parquet(path).select("doc_id", "slot", F.col("shard").cast("string").alias("shard"))


def mixed_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's chance to be drawn for a balanced mix of sources, languages and topics, and the draw."""
    docs = read_table(spark, sf_dir, "documents")
    described = mixing.describe(docs, mixing.fit_topics(docs)).select("doc_id", "source", "lang", "topic", "n_tokens")
    described = described.checkpoint() if spark.sparkContext.getCheckpointDir() else described
    return mixing.draw(described, mixing.rake(mixing.token_cells(described)))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return metric_tree.search(vectors, vectors.where("vec_id % 100 = 0"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chance that a document is of good quality, learned from labelled documents outside the held-out third."""
    docs = read_table(spark, sf_dir, "documents")
    model = quality_model.fit(quality_model.labelled_texts(docs, read_table(spark, sf_dir, "labels")))
    scored = quality_model.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", quality_model.held_out().alias("held_out"), "score", "predicted")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to keep every crawled page, by its URL."""
    return url_filter.judge(read_table(spark, sf_dir, "pages"), URL_RULES)
