"""Cuts whole batches of texts into the words of a byte-level BPE tokenizer, and looks up each distinct word's ids once.

A byte-level BPE tokenizer first splits a text into words (an optional leading space with a run of letters, digits
or other signs; English contractions; runs of white space) and then encodes every word by itself. Words repeat a lot,
so a batch is cut with array operations, each word is named by a 64-bit hash, and only words that this Python worker
has not met yet are encoded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import regex

LETTER, DIGIT, SIGN, SPACE = range(4)
#: What may follow an apostrophe that starts a word.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Characters handled at once, and distinct words remembered by a Python worker; both bound memory only.
CHUNK_CHARS, REMEMBERED_WORDS = 250_000, 1_500_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@cache
def _kinds() -> np.ndarray:
    """Kind of every code point."""
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "�" for c in range(0x110000))
    kinds = np.full(0x110000, SIGN, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            kinds[found.start() : found.end()] = kind
    return kinds


_powers = [np.ones(1, np.uint64)] * 2


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n + 1 powers of the base of all hashes, and of its inverse; a worker keeps one copy, of the longest."""
    if len(_powers[0]) <= n:
        _powers[:] = [np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, b, np.uint64))]) for b in (_BASE, _INVERSE)]
    return _powers[0][: n + 1], _powers[1][: n + 1]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def word_starts(points: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Positions where words start, in texts laid end to end that start at the positions `pieces` (none empty)."""
    kind = _kinds()[points]
    first = np.zeros(len(points) + 1, bool)
    first[pieces] = first[-1] = True
    space, last = kind == SPACE, first[1:]
    change = first[:-1].copy()
    change[1:] |= kind[1:] != kind[:-1]
    # White space: one word up to the character before the next word, and that character starts a word of its own.
    begins = change.copy()
    begins[:-1] |= space[:-1] & ~space[1:] & ~last[:-1]
    # A single blank before other characters belongs to them.
    begins[1:] &= ~(change[1:] & ~space[1:] & ~first[1:-1] & (points[:-1] == 32))
    quotes = np.flatnonzero((points == 39) & begins)
    for tail in CONTRACTIONS:
        at = quotes[quotes + len(tail) < len(points)]
        for k, c in enumerate(tail, 1):
            at = at[(points[at + k] == ord(c)) & ~first[at + k]]
        begins[at + 1] = False
        after = at + len(tail) + 1
        begins[after[after < len(points)]] = True
    return np.flatnonzero(begins)


def word_hashes(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's characters."""
    size = 1 << max(16, int(len(points)).bit_length())
    up, down = powers(size)
    total = np.zeros(len(points) + 1, np.uint64)
    np.cumsum((points + np.uint32(1)) * up[: len(points)], out=total[1:])
    at = total[starts]
    found = (np.append(at[1:], total[-1]) - at) * down[starts]
    return (found ^ (found >> np.uint64(31))) * np.uint64(_BASE)


def _with(values: np.ndarray, at: int, more: np.ndarray) -> np.ndarray:
    """`values` with `more` from position `at` on, in a somewhat longer array if they don't fit."""
    if at + len(more) > len(values):
        values, old = np.empty((at + len(more)) * 9 // 8 + 1, values.dtype), values
        values[:at] = old[:at]
    values[at : at + len(more)] = more
    return values


class WordIds:
    """Ids of texts, by way of a function that gives all ids of a list of distinct words, and their number in each."""

    def __init__(self, encode_words: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], special: dict[str, int]):
        self.encode_words, self.special = encode_words, special
        self._cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._forget()

    def _forget(self) -> None:
        """Words are numbered as they come; `slots` finds a word's number by its hash, or at one of the next places."""
        self.size, self.slots = 0, np.full(1 << 16, -1, np.int32)
        self.keys, self.ends, self.ids = np.zeros(1, np.uint64), np.zeros(1, np.int64), np.empty(0, np.uint32)

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(65 - len(self.slots).bit_length())).astype(np.int64)

    def _learn(self, text: str, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        fresh, where = np.unique(hashes, return_index=True)
        ids, n = self.encode_words([text[a:b] for a, b in zip(starts[where].tolist(), ends[where].tolist(), strict=True)])
        before, known = self.size, int(self.ends[self.size])
        self.size += len(fresh)
        self.keys = _with(self.keys, before, fresh)
        self.ends = _with(self.ends, before + 1, known + np.cumsum(n))
        self.ids = _with(self.ids, known, ids)
        if 2 * self.size > len(self.slots):
            self.slots, before = np.empty(0, np.int32), 0
            self.slots = np.full(1 << (2 * self.size).bit_length(), -1, np.int32)
        numbers = np.arange(before, self.size, dtype=np.int32)
        at = self._slot(self.keys[before : self.size])
        while len(numbers):
            free = self.slots[at] < 0
            self.slots[at[free]] = numbers[free]
            left = self.slots[at] != numbers  # the place was taken, or another new word got it
            numbers, at = numbers[left], (at[left] + 1) % len(self.slots)

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, negative for one not met yet."""
        at = self._slot(hashes)
        found = self.slots[at]
        left = np.flatnonzero((self.keys[found] != hashes) & (found >= 0))
        while len(left):
            at[left] = (at[left] + 1) % len(self.slots)
            found[left] = self.slots[at[left]]
            left = left[(self.keys[found[left]] != hashes[left]) & (found[left] >= 0)]
        return found

    def _encode_plain(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some nonempty texts, and their number in each."""
        text = "".join(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        begin = np.cumsum(lengths) - lengths
        points = code_points(text)
        starts = word_starts(points, begin)
        hashes = word_hashes(points, starts)
        at = self._known(hashes)
        new = np.flatnonzero(at < 0)
        if len(new):
            if self.size > REMEMBERED_WORDS:
                self._forget()
                new = np.arange(len(at))
            ends = np.append(starts[1:], len(points))
            self._learn(text, starts[new], ends[new], hashes[new])
            at[new] = self._known(hashes[new])
        first = self.ends[at]
        n = self.ends[at + 1] - first
        upto = np.cumsum(n)
        ids = self.ids[np.repeat(first - upto + n, n) + np.arange(upto[-1])]
        return ids, np.add.reduceat(n, np.searchsorted(starts, begin))

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; none for a null or empty one."""
        k = 0
        while k < len(texts):
            size, chunk = 0, []
            while k < len(texts) and (not chunk or size + len(texts[k] or "") <= CHUNK_CHARS):
                chunk.append(texts[k] or "")
                size += len(chunk[-1])
                k += 1
            yield from self._encode_chunk(chunk)

    def _encode_chunk(self, texts: list[str]) -> Iterator[np.ndarray]:
        cut = [self._cut.split(t) if self._cut and any(s in t for s in self.special) else [t] for t in texts]
        plain = [p for pieces in cut for p in pieces[::2] if p]
        ids, n = self._encode_plain(plain) if plain else (np.empty(0, np.uint32), np.empty(0, np.int64))
        parts = iter(np.split(ids, np.cumsum(n)[:-1]))
        for pieces in cut:
            own = [next(parts) if k % 2 == 0 else np.array([self.special[p]], np.uint32) for k, p in enumerate(pieces) if p]
            yield own[0] if len(own) == 1 else np.concatenate([np.empty(0, np.uint32), *own])
