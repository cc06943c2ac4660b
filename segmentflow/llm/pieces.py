"""Token ids of texts for a SentencePiece BPE model, found by backtracking, and back to text.

Merging keeps two neighbouring tokens apart exactly if merging their joined text again gives
the same two tokens.  A text's ids are therefore the one row of tokens whose neighbours all
pass that check.  An automaton of all tokens finds the longest one at a character; it goes
first, then its own beginnings, and a bit field remembers the positions from which no row
leads to the end, so that none is tried twice.  Every check is kept, as is every word's result.
"""

from __future__ import annotations

import functools
import math
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from segmentflow.llm.words import WordIds, encode_words, kinds

SPACE = "▁"
CACHED_WORDS = 1_000_000
CACHED_PAIRS = 1_000_000

#: Kinds of characters between which a text may be cut into words, finest first: blanks, marks and letters; blanks and others; all alike.
BLANK, MARK, LETTER = range(3)
CUTS = (
    kinds(LETTER, (MARK, "\0@[`{¿\u2000\u206f"), (BLANK, SPACE * 2)),
    kinds(LETTER, (BLANK, SPACE * 2)),
    kinds(BLANK),
)


class PieceEncoder:
    """Encodes as the model's own library does, for BPE models that spell unknown characters in bytes."""

    def __init__(self, model_file: str):
        self.processor = model = SentencePieceProcessor(model_file=model_file)
        every = range(model.vocab_size())
        self.bytes = [i for i in every if model.is_byte(i)]
        if len(self.bytes) != 256:
            raise ValueError(f"{model_file} has no tokens for single bytes")
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.automaton = ahocorasick.Automaton()
        self.heads: dict[str, tuple[str, ...]] = {}
        self.tails: dict[str, tuple[str, ...]] = {}
        for piece in self.ids:
            if len(piece) > 1 and self.merge(piece) == [piece]:
                self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        self.longest_piece = max(map(len, self.automaton), default=1)
        self.shorter: dict[str, str] = {}
        self.longest: dict[str, str] = {}
        for piece in self.automaton:
            self.add_beginnings(piece)
        for piece in sorted(self.ids, key=len):
            self.add_edges(piece)
        # No merge crosses a cut that goes through none of the pieces.
        pieces = np.frombuffer("\0".join(self.ids).encode("utf-32-le"), "<u4")
        inside = (pieces[1:] != 0) & (pieces[:-1] != 0)
        self.kinds = next(cut for cut in CUTS if not (self.word_starts(pieces, cut)[1:] & inside).any())
        self.pairs: dict[tuple[str, str], bool] = {}
        self.packed = {piece: struct.pack("<I", i) for piece, i in self.ids.items()}
        self.known = WordIds(self.encode_word, CACHED_WORDS)

    def merge(self, text: str, until: int = 1) -> list[str]:
        """Joins the best-scored neighbours, leftmost first, until none or only ``until`` parts are left."""
        parts = list(text)
        while True:
            joined = [(-self.scores[a + b], n) for n, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not joined or len(parts) <= until:
                return parts
            at = min(joined)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def add_beginnings(self, piece: str) -> None:
        """Notes the longest token in each beginning of ``piece``, and the next shorter one in ``piece`` itself."""
        token = piece[0]
        for end in range(1, len(piece)):
            if end > 1 and piece[:end] in self.automaton:
                token = piece[:end]
            self.longest[piece[:end]] = token
        self.longest[piece] = piece
        self.shorter[piece] = token

    def add_edges(self, piece: str) -> None:
        """Notes what stands at either end of ``piece`` while it is merged, from one character to the whole.

        Only for pieces that score less than their parts, which are merged in order of score.
        """
        if len(piece) == 1:
            self.heads[piece] = self.tails[piece] = (piece,)
        elif piece in self.automaton:
            first, last = self.merge(piece, until=2)
            if first in self.heads and last in self.heads and all(len(p) == 1 or self.scores[p] > self.scores[piece] for p in (first, last)):
                self.heads[piece] = (*self.heads[first], piece)
                self.tails[piece] = (*self.tails[last], piece)

    def fit(self, left: str, right: str) -> bool:
        """Whether merging leaves these two tokens side by side."""
        pair = (left, right)
        if pair not in self.pairs:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            known = left in self.tails and right in self.heads
            self.pairs[pair] = self.merge_edges(self.tails[left], self.heads[right]) if known else self.merge(left + right) == [left, right]
        return self.pairs[pair]

    def merge_edges(self, tails: tuple[str, ...], heads: tuple[str, ...]) -> bool:
        """Merges two tokens again, looking only at the parts beside their border; false if a merge crosses it."""
        scores, never = self.scores, -math.inf
        a = b = 0
        while True:
            across = scores.get(tails[a] + heads[b], never)
            left = scores[tails[a + 1]] if a + 1 < len(tails) else never
            right = scores[heads[b + 1]] if b + 1 < len(heads) else never
            if across > left and across >= right:
                return False
            if left == right == never:
                return True
            if left >= right:
                a += 1
            else:
                b += 1

    def split(self, text: str) -> list[str]:
        """The tokens of ``text``, by backtracking."""
        size, most, fits = len(text), self.longest_piece, self.pairs.get
        matched, longest, shorter = self.automaton.longest_prefix, self.longest, self.shorter.get
        failed = bytearray(size // 8 + 1)
        tokens, last, at = [], "", 0
        while at < size:
            ahead = text[at : at + most]
            token = longest.get(ahead[: matched(ahead)]) or text[at]
            while True:
                end = at + len(token)
                if not failed[end >> 3] >> (end & 7) & 1:
                    fit = fits((last, token)) if last else True
                    if fit or fit is None and self.fit(last, token):
                        break
                token = shorter(token)
                while not token:
                    failed[at >> 3] |= 1 << (at & 7)
                    token = tokens.pop()
                    at -= len(token)
                    token = shorter(token)
                    last = tokens[-1] if tokens else ""
            tokens.append(token)
            last, at = token, end
        return tokens

    def word_starts(self, characters: np.ndarray, cut: np.ndarray | None = None) -> np.ndarray:
        """Where words start: at another kind of character, except after blanks, which belong to what follows."""
        kind = (self.kinds if cut is None else cut)[characters]
        return np.append(True, (kind[1:] != kind[:-1]) & (kind[:-1] != BLANK))

    def encode_word(self, word: str) -> bytes:
        """The word's ids as 32-bit little-endian bytes."""
        spelled = lambda token: b"".join(struct.pack("<I", self.bytes[b]) for b in token.encode())
        return b"".join([self.packed.get(token) or spelled(token) for token in self.split(word)])

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        return [ids.tolist() for ids in encode_words([self.processor.normalize(t) for t in texts], self.word_starts, self.known)]

    def encode(self, text: str) -> list[int]:
        return self.encode_all([text])[0]


@functools.cache
def piece_encoder(model_file: str) -> PieceEncoder:
    """One encoder for all tasks of a worker process."""
    return PieceEncoder(model_file)


def encode_texts(documents: DataFrame, model_file: str, with_end: bool = True) -> DataFrame:
    """``doc_id``, ``ids`` (with the model's end id last, unless told otherwise) and ``decoded``, the text of the ids.

    A null text counts as empty: only the end id, decoded as an empty text.  Repeated rows
    give repeated results, no documents none.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(model_file)
        end = [encoder.processor.eos_id()] if with_end else []
        for batch in batches:
            for first in range(0, len(batch), 500):
                rows = batch[first : first + 500]
                ids = [own + end for own in encoder.encode_all([text or "" for text in rows["text"]])]
                yield pd.DataFrame({"doc_id": rows["doc_id"], "ids": ids, "decoded": [encoder.processor.decode(i) for i in ids]})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(encode, f"doc_id {id_type}, ids array<int>, decoded string")
