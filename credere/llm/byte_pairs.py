"""Byte-pair encoding and decoding in linear time, equal to applying the merges in order.

Encoding takes the longest token at each place and steps back where it leads nowhere.
One Aho-Corasick pass over a word finds the longest token that starts at each place.
A token may follow another only if the two stay apart when their bytes are merged
together; whether they do is kept in a table of pairs, filled as pairs are met. A
sequence in which all neighbours stay apart is the one that the merges produce, and
there is only one for each beginning of a word. So a place from which no token leads on
is never tried again.

Decoding looks tokens up in one run of bytes by a table of offsets.
"""

from __future__ import annotations

import json
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from credere.llm.words import Remembered, parts_of

#: What a byte-level tokenizer keeps apart before it merges: English endings, words, numbers, signs, white space.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pairs of tokens that a Python worker remembers.
MAX_PAIRS = 2_000_000
#: Tokens decoded at once, which bounds memory for very long texts.
DECODED_AT_ONCE = 1 << 18


def byte_alphabet() -> str:
    """The character that stands for each byte: itself where it is printable, else the next one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return "".join(chr(b if b in printable else 256 + others.index(b)) for b in range(256))


class BytePairs:
    """The vocabulary of a byte-level BPE definition (JSON text), ready to encode and decode.

    Inside, tokens are numbered by age: single characters first, then one for each merge.
    """

    def __init__(self, definition: str):
        stated = json.loads(definition)
        vocabulary: dict[str, int] = stated["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in stated["model"]["merges"]]
        made = {a + b for a, b in merges}
        tokens = [t for t in vocabulary if t not in made] + [a + b for a, b in merges]
        number = {t: i for i, t in enumerate(tokens)}
        singles = len(tokens) - len(merges)

        self.ids = [vocabulary[t] for t in tokens]
        self.length = [len(t) for t in tokens]
        self.merged = {(number[a], number[b]): singles + i for i, (a, b) in enumerate(merges)}
        # The tokens that stood at a token's left and right edge while it was built, the youngest last.
        self.left_edge = [(i,) for i in range(singles)]
        self.right_edge = [(i,) for i in range(singles)]
        for (a, b), new in self.merged.items():
            self.left_edge.append((*self.left_edge[a], new))
            self.right_edge.append((*self.right_edge[b], new))
        # A token that merging never produces, because its parts are torn up before, takes no part.
        usable = {tokens[i]: i for i in range(singles)} | {
            tokens[new]: new for (a, b), new in self.merged.items() if self.first_merge(a, b) == new}
        self.shorter = [next((usable[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in usable), -1) for t in tokens]
        self.matches = ahocorasick.Automaton()
        for t, i in usable.items():
            self.matches.add_word(t, (len(t) - 1, i))
        self.matches.make_automaton()
        self.apart: dict[tuple[int, int], bool] = {}

        self.alphabet = {i: c for i, c in enumerate(byte_alphabet())}
        self.pieces = Remembered(self._encode_piece)
        self.inner, self.first = Remembered(lambda part: self._encode_part(" " + part)), Remembered(self._encode_part)
        added = {t["content"]: t["id"] for t in stated.get("added_tokens", [])}
        self.added = added
        self.splits = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

        to_byte = {c: i for i, c in self.alphabet.items()}
        spelled = {i: bytes(to_byte[c] for c in t) for t, i in vocabulary.items()}
        spelled |= {i: t.encode() for t, i in added.items()}
        in_order = [spelled.get(i, b"") for i in range(max(spelled, default=-1) + 1)]
        self.offsets = np.cumsum([0, *map(len, in_order)])
        self.spelling = np.frombuffer(b"".join(in_order), np.uint8)

    def first_merge(self, left: int, right: int) -> int | None:
        """The token that first joins bytes of ``left`` with bytes of ``right`` when both are merged
        from single bytes side by side; None if they stay apart."""
        never = len(self.ids)
        ends, starts = (*self.right_edge[left], never), (*self.left_edge[right], never)
        i = j = 0
        while ends[i] != never and starts[j] != never:
            joined = self.merged.get((ends[i], starts[j]), never)
            # The oldest merge comes first, and of equal ones the leftmost.
            if joined < ends[i + 1] and joined <= starts[j + 1]:
                return joined
            if ends[i + 1] <= starts[j + 1]:
                i += 1
            else:
                j += 1
        return None

    def _stay_apart(self, left: int, right: int) -> bool:
        """Work out one pair and enter it in the table."""
        if len(self.apart) >= MAX_PAIRS:
            self.apart.clear()
        apart = self.apart[left, right] = self.first_merge(left, right) is None
        return apart

    def encode_piece(self, piece: str) -> list[int]:
        """The tokens (by age) of one piece, given in the byte alphabet."""
        length, shorter, known, size = self.length, self.shorter, self.apart.get, len(piece)
        longest = [-1] * (size + 1)
        for end, (back, token) in self.matches.iter(piece):
            longest[end - back] = token
        found: list[int] = []
        closed: set[int] = set()
        place, token, last = 0, longest[0], -1
        while place < size:
            while token >= 0:
                after = place + length[token]
                if after not in closed:
                    apart = last < 0 or known((last, token))
                    if apart or (apart is None and self._stay_apart(last, token)):
                        break
                token = shorter[token]
            if token >= 0:
                found.append(token)
                place, last, token = after, token, longest[after]
            elif found:
                closed.add(place)
                token = found.pop()
                place, last, token = place - length[token], found[-1] if found else -1, shorter[token]
            else:
                raise ValueError("the vocabulary lacks single bytes")
        return found

    def _encode_piece(self, piece: str) -> bytes:
        spelled = piece.encode().decode("latin-1").translate(self.alphabet)
        return array("i", [self.ids[t] for t in self.encode_piece(spelled)]).tobytes()

    def _encode_part(self, part: str) -> bytes:
        return b"".join([self.pieces[x] for x in PIECE.findall(part)])

    def _encode_plain(self, text: str) -> bytes:
        head, *rest = parts_of(text)
        return self.first[head] + b"".join(map(self.inner.__getitem__, rest))

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``. The strings of added tokens become those tokens."""
        if self.splits is None or not any(t in text for t in self.added):
            raw = self._encode_plain(text)
        else:
            raw = b"".join(
                array("i", [self.added[x]]).tobytes() if x in self.added else self._encode_plain(x) for x in self.splits.split(text))
        return np.frombuffer(raw, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; unknown ids are left out, and bytes that are no UTF-8 become U+FFFD."""
        ids = ids[(ids >= 0) & (ids < len(self.offsets) - 1)]
        spelled = []
        for at in range(0, len(ids), DECODED_AT_ONCE):
            some = ids[at : at + DECODED_AT_ONCE]
            starts, lengths = self.offsets[some], self.offsets[some + 1] - self.offsets[some]
            before = np.cumsum(lengths) - lengths
            spelled.append(self.spelling[np.repeat(starts - before, lengths) + np.arange(lengths.sum())].tobytes())
        return b"".join(spelled).decode("utf-8", "replace")


_loaded: dict[str, BytePairs] = {}


def _pairs(definition: str) -> BytePairs:
    """One vocabulary for each Python worker, which serves many tasks."""
    if definition not in _loaded:
        _loaded.clear()
        _loaded[definition] = BytePairs(definition)
    return _loaded[definition]


def encode_texts(text: Column, definition: str) -> Column:
    """Token ids (``array<int>``) of a text column. A missing text is an empty one.

    ``definition`` is the JSON text of a byte-level BPE tokenizer without normalizer,
    template or options for added tokens. Each text gets the ids that its merges,
    applied in order, give, however long it is; equal texts get equal ids.
    """

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        pairs = _pairs(definition)
        found = [pairs.encode(x or "") for x in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))

    return encoded(text)


def decode_ids(ids: Column, definition: str) -> Column:
    """The texts of a column of token ids (``array<int>``). Missing ids are an empty text."""

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        pairs = _pairs(definition)
        return pa.array([
            pairs.decode(x.values.to_numpy(zero_copy_only=False).astype(np.int64)) if x.is_valid else "" for x in lists
        ], pa.string())

    return decoded(ids)
