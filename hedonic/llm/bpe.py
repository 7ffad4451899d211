"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

Merging works on all new words of a batch at once, through an index from each pair of neighbouring symbols to all
places where it stands. The pair of lowest rank among those present is merged everywhere, the lists of the pairs that
this makes or breaks are updated, and so on in ascending order of rank. Words don't influence one another, so each
word ends as if merged alone.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from hedonic.llm.pretokens import WordIds

#: Texts whose ids a Python worker holds at once.
TOGETHER = 500


def byte_symbols() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Vocabulary:
    """Merges and tokens of a tokenizer file of the byte-level BPE kind."""

    def __init__(self, definition: str):
        read = json.loads(definition)
        ids = read["model"]["vocab"]
        symbols = byte_symbols()
        self.byte_ids = [ids[s] for s in symbols]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(read["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges.setdefault((ids[left], ids[right]), (rank, ids[left + right]))
        self.special = {t["content"]: t["id"] for t in read.get("added_tokens", [])}
        as_byte = {s: b for b, s in enumerate(symbols)}
        self.tokens = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            self.tokens[i] = bytes(as_byte[s] for s in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.words = WordIds(self.encode_words, self.special)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some words and their number in each, by merging pairs in ascending order of rank over all words at once."""
        symbol: list[int] = []
        ends = []
        for word in words:
            symbol += map(self.byte_ids.__getitem__, word.encode("utf-8", "surrogatepass"))
            symbol.append(-1)  # no pair has it, so none reaches across words
            ends.append(len(symbol))
        following, before = list(range(1, len(symbol) + 1)), list(range(-1, len(symbol) - 1))
        places: dict[tuple[int, int], list[int]] = defaultdict(list)
        for k, pair in enumerate(zip(symbol, symbol[1:], strict=False)):
            places[pair].append(k)
        merges = self.merges
        active = [(merges[pair][0], pair) for pair in places if pair in merges]
        heapq.heapify(active)
        places = defaultdict(list, {pair: places[pair] for _, pair in active})
        while active:
            _, pair = heapq.heappop(active)
            left, right = pair
            merged = merges[pair][1]
            for k in sorted(places.pop(pair, ())):
                after = following[k]
                if symbol[k] != left or symbol[after] != right:
                    continue  # an earlier merge took one of the two
                symbol[k], symbol[after] = merged, -2
                after = following[k] = following[after]
                before[after] = k
                for at, new in ((before[k], (symbol[before[k]], merged)), (k, (merged, symbol[after]))):
                    if new in merges:
                        if new not in places:
                            heapq.heappush(active, (merges[new][0], new))
                        places[new].append(at)
        left_over = np.array(symbol, np.int64)
        kept = left_over >= 0
        return left_over[kept], np.diff(np.cumsum(kept)[np.array(ends, np.int64) - 1], prepend=0)

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text; none for a null or empty one. Special tokens written in a text get their own ids."""
        return self.words.encode(texts)

    def decode(self, ids: list[int]) -> str:
        """The text of some ids; bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@cache
def _vocabulary(definition: str) -> Vocabulary:
    """One for each Python worker, so that words met before needn't be merged again."""
    return Vocabulary(definition)


def encode(docs: DataFrame, tokenizer_file: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key and ids (array of int) of every row. A null or empty text has no ids; rows are neither dropped nor merged."""
    definition = open(tokenizer_file, encoding="utf-8").read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(definition)
        for rows in (rows.slice(k, TOGETHER) for rows in batches for k in range(0, rows.num_rows, TOGETHER)):
            ids = list(vocabulary.encode(rows["text"].to_pylist()))
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([rows["key"], lists], [key, "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.selectExpr(f"`{key}` AS key", f"`{text}` AS text").mapInArrow(run, f"`{key}` {kind}, ids array<int>")


def round_trip(docs: DataFrame, tokenizer_file: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes and decodes every text and returns digests of both: key, n_tokens, ids_sha256 (of the decimal ids
    joined by commas) and decoded_sha256 (of the decoded text). Null and empty texts have no ids and decode to
    nothing."""
    definition = open(tokenizer_file, encoding="utf-8").read()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = _vocabulary(definition)
        decimal = list(map(str, range(len(vocabulary.tokens))))
        for rows in batches:
            n, ids_digest, text_digest = [], [], []
            for found in vocabulary.encode(rows["text"].tolist()):
                ids = found.tolist()
                n.append(len(ids))
                ids_digest.append(sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                text_digest.append(sha256(vocabulary.decode(ids).encode()).hexdigest())
            yield pd.DataFrame({key: rows["key"], "n_tokens": n, "ids_sha256": ids_digest, "decoded_sha256": text_digest})

    kind = docs.schema[key].dataType.simpleString()
    result = f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.selectExpr(f"`{key}` AS key", f"`{text}` AS text").mapInPandas(run, result)
