"""Token-id files: whole corpora as packed 64-bit words, in key order.

A file set is a Parquet folder whose rows are blocks of consecutive documents. A block holds its documents' keys and
id counts and one binary value: the ids in Simple-8b form. There, each 64-bit word starts with a 4-bit selector that
says how many ids share the other 60 bits, all with equal width, so that small ids take few bits. An id too wide for
two to share a word escapes into a word of its own. Packing starts anew every 1024 ids, and the position of each such
run's first word is stored, so a reader may start at any run and decodes all words of one selector at once.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Split

from hedonic.llm.bpe import byte_symbols
from hedonic.llm.pretokens import WordIds

#: How many ids a word may hold and the bits that each then has; a word's selector is its position in this list.
LANES = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
ESCAPE = len(LANES) - 1
RUN = 1024
#: Ids in a block, as soon as a document ends beyond them.
BLOCK_IDS = 1 << 18


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Simple-8b words of nonnegative ids below 2**60, and each run's first word."""
    runs = -(-len(ids) // RUN)
    if not runs:
        return np.empty(0, np.uint64), np.empty(0, np.int32)
    values = np.zeros((runs, RUN + LANES[0][0]), np.uint64)
    values[:, :RUN] = np.append(ids, np.zeros(runs * RUN - len(ids), ids.dtype)).reshape(runs, RUN)
    width = np.full(values.shape, 99, np.uint8)  # nothing fits beyond a run's end
    width[:, :RUN] = np.frexp(values[:, :RUN].astype(np.float64))[1]
    left = np.full(runs, RUN)
    left[-1] = len(ids) - (runs - 1) * RUN
    width[-1, left[-1] :] = 99
    selector = np.full((runs, RUN), ESCAPE, np.uint8)
    widest, span = width, 1
    for s in range(ESCAPE - 1, -1, -1):  # from few wide ids to many narrow ones; where one doesn't fit, no later one does
        n, bits = LANES[s]
        while span < n:  # the widest of n ids from each position on
            step = min(span, n - span)
            widest = np.maximum(widest[:, : widest.shape[1] - step], widest[:, step:])
            span += step
        selector -= (widest[:, :RUN] <= bits).view(np.uint8)
    counts = np.array([n for n, _ in LANES])
    at, live, begins = np.zeros(runs, np.int64), np.arange(runs), np.zeros((runs, RUN), bool)
    while len(live):  # one word of every run at a time
        begins[live, at[live]] = True
        at[live] += counts[selector[live, at[live]]]
        live = live[at[live] < left[live]]
    run, start = np.nonzero(begins)
    chosen = selector[run, start]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for s, (n, bits) in enumerate(LANES):
        those = np.flatnonzero(chosen == s)
        for k in range(n if len(those) else 0):
            words[those] |= values[run[those], start[those] + k] << np.uint64(k * bits)
    return words, np.searchsorted(run, np.arange(runs)).astype(np.int32)


def unpack(words: np.ndarray) -> np.ndarray:
    """All ids of some words, which may start at any run."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([n for n, _ in LANES])[chosen]
    start = np.cumsum(counts) - counts
    ids = np.empty(int(counts.sum()), np.uint64)
    for s, (n, bits) in enumerate(LANES):
        those = np.flatnonzero(chosen == s)
        if len(those):
            shifts = np.arange(n, dtype=np.uint64) * np.uint64(bits)
            ids[start[those][:, None] + np.arange(n)] = (words[those][:, None] >> shifts) & np.uint64((1 << bits) - 1)
    return ids


@cache
def _library_ids(definition: str) -> WordIds:
    """Ids by the tokenizers library, which is asked once for each distinct word.

    Words go to the library as its vocabulary writes them, a hundred in a text with blanks between them. That spares
    it to search for words again, and spares a call for each.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    normal = tokenizer.normalizer
    tokenizer.normalizer, tokenizer.pre_tokenizer = None, Split(" ", "removed")
    symbols = np.array(list(map(ord, byte_symbols())), "<u2")
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    n_bytes = np.zeros(1 + max(vocabulary.values()), np.int64)
    n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        written = list(map(str.encode, map(normal.normalize_str, words) if normal else words))
        sizes = np.fromiter(map(len, written), np.int64, len(written))
        points = symbols[np.frombuffer(b" ".join(written), np.uint8)]
        after = np.cumsum(sizes + 1)  # where the next word starts
        points[after[:-1] - 1] = ord(" ")
        line, cuts = points.tobytes().decode("utf-16-le"), [0, *after[99:-1:100].tolist(), len(points) + 1]
        found = tokenizer.encode_batch_fast([line[a : b - 1] for a, b in pairwise(cuts)], add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, np.int64) for x in found])
        # A word ends with the id that completes its bytes.
        ends = np.searchsorted(np.cumsum(n_bytes[ids]), np.cumsum(sizes), "right")
        return ids, np.diff(ends, prepend=0)

    return WordIds(encode, special)


def write(docs: DataFrame, path: str, tokenizer_file: str, *, end_id: int = 0, key: str = "doc_id", text: str = "text") -> None:
    """Encodes every whole text, appends `end_id` and writes all ids to a new folder `path` in ascending key order.

    Null and empty texts consist of the end id alone. Rows with equal keys stay apart, next to one another; null
    keys come first.
    """
    definition = open(tokenizer_file, encoding="utf-8").read()
    spark = docs.sparkSession

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _library_ids(definition)
        end = np.array([end_id], np.uint32)
        part, before = TaskContext.get().partitionId(), 0
        keys, found, size = [], [], 0

        def block() -> pd.DataFrame:
            packed, runs = pack(np.concatenate(found))
            row = {"part": part, "before": before, "keys": keys, "n": [len(x) for x in found], "runs": runs, "ids": packed.astype("<u8").tobytes()}
            return pd.DataFrame({k: pd.Series([v], dtype=None if isinstance(v, int) else object) for k, v in row.items()})

        for rows in batches:
            missing = rows["missing"].tolist()
            for k, (own, ids) in enumerate(zip(rows["key"].tolist(), words.encode(rows["text"].tolist()), strict=True)):
                keys.append(None if missing[k] else own)
                found.append(np.concatenate([ids, end]))
                size += len(found[-1])
                if size >= BLOCK_IDS:
                    yield block()
                    before += size
                    keys, found, size = [], [], 0
        if found:
            yield block()

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "key").sortWithinPartitions("key")
    whole = ordered.select(F.coalesce("key", F.lit(0).cast(kind)).alias("key"), F.col("key").isNull().alias("missing"), "text")
    blocks = whole.mapInPandas(run, f"part int, before long, keys array<{kind}>, n array<int>, runs array<int>, ids binary")
    blocks.write.option("compression", "none").parquet(path)


def read(spark: SparkSession, path: str, *, key: str = "doc_id", digest: bool = False) -> DataFrame:
    """One row for each document of a file set: key, start (the ids of all documents before it), n_tokens and ids.

    With `digest`, ids_crc32 stands in place of ids: the unsigned crc32 of the ids as little-endian 32-bit numbers.
    """
    blocks = spark.read.parquet(path)
    kind = blocks.schema["keys"].dataType.elementType.simpleString()
    # One number for each file part: the ids in the parts before it.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("n", F.lit(0).cast("long"), lambda a, x: a + x)).alias("size")).collect()
    offsets, total = {}, 0
    for part, size in sorted(map(tuple, sizes)):
        offsets[part] = total
        total += size

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for part, before, keys, n, packed in zip(rows["part"], rows["before"], rows["keys"], rows["n"], rows["ids"], strict=True):
                ids = unpack(np.frombuffer(packed, "<u8")).astype("<u4")
                ends = np.cumsum(n, dtype=np.int64)
                each = np.split(ids, ends[:-1])
                own = [zlib.crc32(x.tobytes()) for x in each] if digest else [x.astype(np.int64) for x in each]
                known = pd.Series(list(keys), dtype=object)
                yield pd.DataFrame({key: known, "start": offsets[part] + before + ends - n, "n_tokens": np.asarray(n, np.int64), "ids_crc32" if digest else "ids": pd.Series(own, dtype=np.int64 if digest else object)})

    what = "ids_crc32 long" if digest else "ids array<long>"
    return blocks.select("part", "before", "keys", "n", "ids").mapInPandas(run, f"`{key}` {kind}, start long, n_tokens long, {what}")
