"""Finds and removes long strings that repeat anywhere in a corpus, byte for byte.

Every string of `length` bytes picks an anchor: the piece of it whose hash is lowest. Equal strings pick the same
anchor, so only texts around anchors that occur more than once are compared, each such surrounding once. An anchor with
very many different surroundings gives way to longer ones, until each has few.

Surroundings that share an anchor are aligned on it and indexed by a run-compressed Burrows-Wheeler transform: for each
column, the rows are sorted by what follows, and their symbols there form runs. Inside a run neighbours stay neighbours
and their common string grows, so the index keeps an entry only where a run ends: the two rows that part there, and how
far their common string goes. The longest match of every suffix with any other row streams out of these entries, and
those of `length` bytes or more mark what repeats. Texts and surroundings that repeat as a whole are told by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.functions.joins import bounded_broadcast
from hedonic.llm.measured import measured_broadcast
from hedonic.llm.pretokens import powers
from hedonic.llm.shingles import mix

#: Bytes of text handled at once; positions within them take 24 bits.
PIECE = 1 << 23
_PAD = 256
#: Surroundings indexed together, and the most that one anchor may have before longer anchors replace it.
TOGETHER, MOST = 4096, 16_384


def gram_bytes(length: int) -> int:
    """Length of the first anchors."""
    return length * 16 // 25


def _sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = powers(1 << max(16, len(data).bit_length()))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)], out=total[1:])
    return total, down


def _anchors(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Position and hash of every anchor of a text, the hash of its surroundings and where these end."""
    reach = length - gram  # a string with this anchor starts and ends within so many bytes of it
    found = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    for begin in range(0, len(data) - length + 1, PIECE):
        before = min(begin, reach)
        piece = data[begin - before : begin + PIECE + 2 * length]
        total, down = _sums(piece)
        n = min(PIECE, len(data) - length + 1 - begin) + reach  # places for anchors of the strings that start here
        names = mix((total[before + gram :][:n] - total[before:][:n]) * down[before:][:n])
        order = (names & ~np.uint64((1 << 24) - 1)) | np.arange(n, dtype=np.uint64)
        # Lowest of each reach + 1 in a row, from running minima to both sides within blocks of that size.
        width = reach + 1
        blocks = np.concatenate([order, np.full(-n % width, ~np.uint64(0))]).reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, 1).reshape(-1)
        back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].reshape(-1)
        least = np.minimum(back[: n - reach], ahead[reach:n])
        chosen = np.unique(least & np.uint64((1 << 24) - 1)).astype(np.int64)
        at = chosen + before
        low, high = np.maximum(at - reach, 0), np.minimum(at + length, len(piece))
        around = mix((total[high] - total[low]) * down[low] + mix((at - low).astype(np.uint64)))
        found.append((chosen + begin, names[chosen], around, high + begin - before))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _data(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _anchor_table(texts: DataFrame, length: int, gram: int, before: int) -> DataFrame:
    """The anchors of texts (text_id, text, at); where `at` lists anchors with a reach of `before`, only those of their strings."""
    reach = length - gram

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            own, found = [], []
            for name, text, wanted in zip(rows["text_id"].tolist(), rows["text"].tolist(), rows["at"], strict=True):
                anchors = _anchors(_data(text), length, gram)
                if wanted is not None:
                    wanted = np.sort(wanted)
                    near = np.searchsorted(wanted, anchors[0] - reach) < np.searchsorted(wanted, anchors[0] + before, "right")
                    anchors = tuple(x[near] for x in anchors)
                found.append(anchors)
                own.append(np.full(len(anchors[0]), name, np.int64))
            if found:
                at, names, around, stop = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pd.DataFrame({"text_id": np.concatenate(own), "at": at, "anchor": names.view(np.int64), "around": around.view(np.int64), "stop": stop})

    return texts.mapInPandas(run, "text_id long, at long, anchor long, around long, stop long")


class RunEnds(NamedTuple):
    """An entry for each end of a run: the last row of the run, the first of the next, and the columns of their common string."""

    last: np.ndarray
    first: np.ndarray
    start: np.ndarray
    stop: np.ndarray


def run_index(frames: np.ndarray, group: np.ndarray) -> RunEnds:
    """Indexes rows of symbols, padded to both sides where a text ends; `group` ascends, and groups don't meet."""
    n, columns = frames.shape
    symbols, base = np.ascontiguousarray(frames.T), group.astype(np.int64) * (_PAD + 1)
    order, stop = np.arange(n, dtype=np.int32), np.full(n, columns, np.int32)  # stop: of what a row shares with the one before
    places, parts, found = np.arange(n), np.ones(n, bool), []
    for column in range(columns - 1, -1, -1):
        here = symbols[column][order]
        key = base + here
        parts[1:] = (key[1:] != key[:-1]) | (here[1:] == _PAD)  # padding equals nothing
        head = np.flatnonzero(parts)
        found.append((order[head - 1], order[head], np.full(len(head), column + 1, np.int32), stop[head]))
        runs = key[head]
        moved = np.argsort(runs, kind="stable")
        begins = np.full(len(head), column, np.int32)
        after = np.flatnonzero((runs[moved[1:]] == runs[moved[:-1]]) & (here[head[moved[1:]]] != _PAD)) + 1
        if len(after):  # runs that meet now share what all rows between them shared
            between = np.stack([moved[after - 1] + 1, moved[after]], 1).reshape(-1)
            least = np.minimum.reduceat(np.minimum.reduceat(stop, head), between)[::2]
            begins[after] = np.maximum(np.minimum(least, stop[head[moved[after]]]), column + 1)
        sizes = np.diff(head, append=n)[moved]
        starts = np.cumsum(sizes) - sizes
        moves = np.repeat(head[moved] - starts, sizes) + places
        order, stop = order[moves], stop[moves]
        stop[starts] = begins
    found.append((np.roll(order, 1), order, np.zeros(n, np.int32), stop))
    return RunEnds(*(np.concatenate(x) for x in zip(*found, strict=True)))


def long_matches(index: RunEnds, rows: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First column and end of what strings of `length` symbols cover that another row has in the same place.

    Such strings are longer than half a row, so they overlap. Rows without one get an end of 0.
    """
    long = index.stop - index.start >= length
    start, stop = np.full(rows, np.iinfo(np.int32).max, np.int32), np.zeros(rows, np.int32)
    for row in (index.last[long], index.first[long]):
        np.minimum.at(start, row, index.start[long])
        np.maximum.at(stop, row, index.stop[long])
    return start, stop


def _indexed(frames: DataFrame, length: int, gram: int) -> DataFrame:
    """text_id, start and stop of what repeats in the surroundings (text_id, at, anchor, skip, bytes)."""
    reach = length - gram
    width = length + reach

    def marks(rows: pd.DataFrame) -> pd.DataFrame:
        table = np.full((len(rows), width), _PAD, np.uint16)
        for k, (skip, data) in enumerate(zip(rows["skip"].tolist(), rows["bytes"], strict=True)):
            table[k, skip : skip + len(data)] = np.frombuffer(data, np.uint8)
        names = rows["anchor"].to_numpy()
        index = run_index(table, np.cumsum(np.concatenate([[0], names[1:] != names[:-1]])))
        start, stop = long_matches(index, len(rows), length)
        some, at = stop > 0, rows["at"].to_numpy() - reach
        return pd.DataFrame({"text_id": rows["text_id"][some], "start": (at + start)[some], "stop": (at + stop)[some]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept, size = [], 0
        for rows in batches:
            kept.append(rows)
            size += len(rows)
            if size >= TOGETHER:
                rows = pd.concat(kept, ignore_index=True)
                names = rows["anchor"].to_numpy()
                cut = int(np.argmax(names == names[-1]))  # the last anchor may go on
                if cut:
                    yield marks(rows.iloc[:cut])
                kept, size = [rows.iloc[cut:]], len(rows) - cut
        if size:
            yield marks(pd.concat(kept, ignore_index=True))

    return frames.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(run, "text_id long, start long, stop long")


def _around(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """The bytes around the wanted anchors (arrays at and anchor) of each text, and how many are missing before them."""
    reach = length - gram

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for name, text, ats, anchors in zip(rows["text_id"].tolist(), rows["text"].tolist(), rows["at"], rows["anchor"], strict=True):
                data = _data(text).tobytes()
                found += [(name, at, anchor, max(0, reach - at), data[max(0, at - reach) : at + length]) for at, anchor in zip(ats.tolist(), anchors.tolist(), strict=True)]
                if len(found) > 20_000:
                    yield pd.DataFrame(found, columns=["text_id", "at", "anchor", "skip", "bytes"])
                    found = []
            if found:
                yield pd.DataFrame(found, columns=["text_id", "at", "anchor", "skip", "bytes"])

    return texts.mapInPandas(run, "text_id long, at long, anchor long, skip int, bytes binary")


def repeated_spans(docs: DataFrame, store: str, *, length: int = 400, text: str = "text") -> DataFrame:
    """text_id (the text's xxhash64) and the arrays start and stop of its runs of bytes that strings found elsewhere cover.

    A text that occurs more than once repeats as a whole: its run stops beyond any text's end. `store` is a new folder for the anchors.
    """
    texts = docs.where(F.octet_length(text) >= length).select(F.xxhash64(text).alias("text_id"), F.col(text).alias("text"))
    copies = texts.select("text_id").groupBy("text_id").agg(F.count("*").alias("n")).where("n > 1")
    every = copies.select("text_id", F.lit(0).cast("long").alias("start"), F.lit(2**62).alias("stop"))
    part, before, gram = texts.withColumn("at", F.lit(None).cast("array<bigint>")), 0, gram_bytes(length)
    while part is not None:
        reach = length - gram
        _anchor_table(part.select("text_id", "text", "at"), length, gram, before).write.parquet(f"{store}/{gram}")
        anchors = docs.sparkSession.read.parquet(f"{store}/{gram}")
        several = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
        anchors = anchors.join(bounded_broadcast(several, 32), "anchor", "left_semi")
        place = F.xxhash64("text_id", "at")
        kinds = anchors.groupBy("anchor", "around").agg(F.min(place).alias("a"), F.max(place).alias("b"), F.min(F.struct("text_id", "at")).alias("one"))
        kinds = kinds.select("anchor", "around", (F.col("a") != F.col("b")).alias("twice"), "one").checkpoint()
        # Surroundings that occur twice as a whole repeat as a whole.
        whole = anchors.join(kinds.where("twice").select("anchor", "around"), ["anchor", "around"], "left_semi")
        whole = whole.select("text_id", F.greatest(F.col("at") - reach, F.lit(0)).alias("start"), "stop").where(F.col("stop") - F.col("start") >= length)
        sizes = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("twice").alias("settled")).where("kinds > 1 AND NOT settled")
        wanted = kinds.join(sizes, "anchor").select("one.text_id", F.struct("one.at", "anchor").alias("x"), (F.col("kinds") > MOST).alias("many"))
        wanted = wanted.groupBy("text_id", "many").agg(F.collect_list("x").alias("x")).select("text_id", "many", "x.at", "x.anchor")
        wanted = measured_broadcast(wanted, "at", "anchor")
        one = texts.join(wanted, "text_id")
        frames = _around(one.where("NOT many").select("text_id", "text", "at", "anchor"), length, gram).dropDuplicates(["text_id", "at"])
        every = every.union(_indexed(frames, length, gram)).union(whole)
        # An anchor as long as the strings themselves has one kind of surroundings, so this comes to an end.
        part = None if wanted.where("many").isEmpty() else one.where("many")
        before, gram = reach, length - reach // 4
    spans = every.groupBy("text_id").agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans"))
    last = "element_at(a, size(a))"
    joined = f"concat(slice(a, 1, size(a) - 1), array(struct({last}.start AS start, greatest({last}.stop, x.stop) AS stop)))"
    merged = F.expr(
        "aggregate(spans, CAST(array() AS array<struct<start:bigint,stop:bigint>>), (a, x) -> "
        f"CASE WHEN size(a) = 0 THEN array(x) WHEN x.start <= {last}.stop THEN {joined} ELSE array_append(a, x) END)"
    )
    return spans.select("text_id", merged.alias("spans")).select("text_id", "spans.start", "spans.stop")


def remove_repeats(docs: DataFrame, store: str, *, length: int = 400, key: str = "doc_id", text: str = "text", content: bool = False) -> DataFrame:
    """Removes each byte covered by a string of `length` bytes that also starts elsewhere in the corpus.

    One row for each row of `docs`: key, n_bytes, n_removed, n_spans (removed runs) and kept_sha256, a digest of the
    bytes left; with `content` also these, as kept. Texts are compared as UTF-8; a null one is empty, and matches
    don't reach across texts. All copies go, the first one too.
    """
    spans = measured_broadcast(repeated_spans(docs, store, length=length, text=text).withColumnRenamed("text_id", "other"), "start", "stop")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = rows.join(spans, F.xxhash64("text") == F.col("other"), "left").select("key", "text", "start", "stop")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (rows.iloc[k : k + 1000] for rows in batches for k in range(0, len(rows), 1000)):
            found = []
            for value, starts, stops in zip(batch["text"].tolist(), batch["start"], batch["stop"], strict=True):
                data = _data(value).tobytes()
                cut = [] if starts is None else [min(x, len(data)) for pair in zip(starts.tolist(), stops.tolist(), strict=True) for x in pair]
                edges = [0, *cut, len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                found.append((len(data), len(data) - len(kept), len(cut) // 2, sha256(kept).hexdigest(), *[kept] * content))
            table = pd.DataFrame(found, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", *["kept"] * content], index=batch.index)
            table.insert(0, key, batch["key"])
            yield table

    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInPandas(run, f"`{key}` {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * content)
