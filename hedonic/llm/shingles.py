"""Sets of word shingles of whole texts, as 64-bit hashes, by array operations on many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from hedonic.llm.pretokens import powers

#: Bytes handled at once; bounds memory only. Powers of the hash base are kept for up to twice as many.
CHUNK_BYTES = 900_000
_BLANK = np.zeros(256, bool)
_BLANK[[*range(9, 14), 32]] = True
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers, one to one."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    return h ^ (h >> np.uint64(29))


def _chunk(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    blank = _BLANK[data]
    inside = np.concatenate([[False], ~blank])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, stop = edges[::2], edges[1::2]
    up, down = powers(1 << len(data).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)], out=total[1:])
    word = mix((total[stop] - total[start]) * down[start])
    # A shingle's hash depends on its words and their order; each text ends at a position of its own.
    joined = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for k in range(words):
        joined = mix(joined + word[k : k + len(joined)])
    ends = np.searchsorted(start, np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1))
    first = 0
    for end in ends.tolist():
        if end - first >= words:
            yield np.unique(joined[first : end - words + 1])
        elif end > first:  # a short text is one shingle
            whole = np.zeros(1, np.uint64)
            for k in range(first, end):
                whole = mix(whole + word[k])
            yield mix(whole + np.uint64(end - first))
        else:
            yield np.empty(0, np.uint64)
        first = end


def shingle_sets(texts: list[str | None], words: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text: hashes of `words` words in a row, as they stand between white space.

    A text with fewer words has one shingle, made of all its words; one without words has none.
    """
    chunk, size = [], 0
    for text in texts:
        chunk.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(chunk[-1])
        if size > CHUNK_BYTES:
            yield from _chunk(chunk, words)
            chunk, size = [], 0
    if chunk:
        yield from _chunk(chunk, words)
