"""Token ids of many texts at once, looking up each of their distinct words only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa


class WordIds(dict):
    """Ids of words as 32-bit little-endian bytes, found when first asked for; holds at most about ``most`` words.

    When half as many are new, the others are forgotten.  Words of over 64 characters are not kept.
    """

    def __init__(self, encode: Callable[[str], bytes], most: int):
        self.encode, self.half = encode, most // 2
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.pop(word, None)
        if ids is None:
            ids = self.encode(word)
        if len(word) <= 64:
            if len(self) >= self.half:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


def kinds(default: int, *kinds: tuple[int, str]) -> np.ndarray:
    """The kind of every character: ``default`` or that of the ranges, pairs of first and last, which it is in."""
    table = np.full(0x110000, default, "u1")
    for kind, ranges in kinds:
        for first, last in zip(ranges[::2], ranges[1::2]):
            table[ord(first) : ord(last) + 1] = kind
    return table


def encode_words(texts: list[str], starts: Callable[[np.ndarray], np.ndarray], known: WordIds) -> list[np.ndarray]:
    """The ids of each text.  ``starts`` tells for each of an array of characters whether a word starts there."""
    joined = "".join(texts)
    if not joined:
        return [np.empty(0, "<u4") for _ in texts]
    characters = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    ends = np.cumsum(np.fromiter(map(len, texts), "i8", len(texts)))
    first = starts(characters)
    first[0] = first[ends[ends < len(first)]] = True
    at = np.flatnonzero(first)
    utf8 = np.cumsum(1 + (characters > 0x7F) + (characters > 0x7FF) + (characters > 0xFFFF))
    offsets = np.append(0, utf8[np.append(at[1:], len(first)) - 1])
    words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(joined.encode())).dictionary_encode()
    ids = [known[word] for word in words.dictionary.to_numpy(zero_copy_only=False)]
    sizes, chosen = np.fromiter(map(len, ids), "i8", len(ids)) // 4, words.indices.to_numpy()
    lengths = sizes[chosen]
    to = np.append(0, np.cumsum(lengths))
    source = np.repeat((np.cumsum(sizes) - sizes)[chosen] - to[:-1], lengths) + np.arange(to[-1])
    return np.split(np.frombuffer(b"".join(ids), "<u4")[source], to[np.searchsorted(at, ends[:-1])])
