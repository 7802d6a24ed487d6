"""Which tokens of two tokenizers cover the same bytes, in each text and over the corpus.

Both tokenizers report spans: ``tokenizers`` counts characters, ``sentencepiece`` bytes.
The spans serve as coarse cuts. Where several tokens share one character, or a token
stands for a single byte, they say nothing about the bytes inside; there the length of
the decoded token decides. Where tokens of both end at the same byte, the text is cut
into groups, and every token of a group is linked with every token of the other side.

Corpus-wide, a pair of ids counts the texts that hold it linked. Counts go back to the
texts by a join: pairs that occur in a notable share of all links are few, whatever the
corpus, and are broadcast; the others are shuffled, and none of them is frequent.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from credere.functions.joins import broadcast_if_small
from credere.llm.byte_pairs import byte_alphabet
from credere.llm.common import unused
from credere.llm.words import MAX_LENGTH, parts_of
from credere.sources.tables import checkpoint_dir

#: Most pairs of ids that are broadcast; each of them makes up more than this part of all links.
MAX_BROADCAST_PAIRS = 250_000
#: Words whose alignment a Python worker remembers.
MAX_REMEMBERED = 300_000
#: Texts whose new words are looked at together.
TEXTS_AT_ONCE = 200

ALIGNMENT = (
    "struct<n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups: string, "
    "pairs: array<bigint>, times: array<bigint>>"
)


class Aligned(NamedTuple):
    """The groups of a part of a text, written out, and its linked pairs, each followed by how often it is linked."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


def token_ends(spans: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes: by its span where that fits the token, else by the tokens' own lengths."""
    return np.where(spans[:, 1] - spans[:, 0] == lengths, spans[:, 1], np.cumsum(lengths))


def written_out(groups: list[tuple[list[int], list[int]]]) -> Aligned:
    links: list[int] = []
    written = []
    n_a = n_b = 0
    for a, b in groups:
        n_a, n_b = n_a + len(a), n_b + len(b)
        if len(a) == len(b) == 1:
            (i,), (j,) = a, b
            links += (i << 32 | j, 1)
            written.append(f"{i}|{j}")
            continue
        if len(a) * len(b) <= 64:
            links += [x for i in a for j in b for x in (i << 32 | j, 1)]
        else:
            often = Counter(b).items()
            links += [x for i, n in Counter(a).items() for j, m in often for x in (i << 32 | j, n * m)]
        written.append(f"{str(a)[1:-1]}|{str(b)[1:-1]}".replace(" ", ""))
    return Aligned(n_a, n_b, len(groups), ";".join(written), array("q", links).tobytes())


class Aligner:
    """A byte-level BPE tokenizer (JSON text) beside a sentencepiece model (its bytes)."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        to_byte = {c: i for i, c in enumerate(byte_alphabet())}
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(to_byte[c] for c in token)
        self.bytes_b = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.length_a, self.length_b = (np.array([len(x) for x in side]) for side in (self.bytes_a, self.bytes_b))
        # What was met lately, and before that: words that return are kept, the many that never do are dropped.
        self.known: dict[str, Aligned | None] = {}
        self.older: dict[str, Aligned | None] = {}

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def align_parts(self, parts: list[str]) -> list[Aligned | None]:
        """Align each part, with a space before it; None where the tokens of one side don't spell it."""
        text = " " + " ".join(parts)
        raw = text.encode()
        found = self.a.encode(text, add_special_tokens=False)
        ids_a, spans_a = found.ids, np.array(found.offsets)
        if len(raw) > len(text):
            # From characters to bytes: a character starts at every byte that doesn't continue one.
            starts = np.flatnonzero(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)
            spans_a = np.append(starts, len(raw))[spans_a]
        # The second tokenizer adds the space itself and leaves it out of its spans. It has no tokens for an empty text.
        pieces = self.b.encode(text[1:], return_type="proto").pieces
        ids_b = [x.id for x in pieces] or [self.b.piece_to_id("▁")]
        ends = np.array([x.end for x in pieces] or [0]) + 1
        spans_b = np.column_stack([np.append(0, ends[:-1]), ends])
        if b"".join([self.bytes_a[i] for i in ids_a]) != raw or b"".join([self.bytes_b[i] for i in ids_b]) != raw:
            return [None] if len(parts) == 1 else [x for part in parts for x in self.align_parts([part])]
        ends_a, ends_b = token_ends(spans_a, self.length_a[ids_a]), token_ends(spans_b, self.length_b[ids_b])
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        upto_a, upto_b = np.searchsorted(ends_a, cuts, "right").tolist(), np.searchsorted(ends_b, cuts, "right").tolist()
        groups = [
            (ids_a[i:j], ids_b[k:m]) for i, j, k, m in zip([0, *upto_a], upto_a, [0, *upto_b], upto_b)
        ]
        last = np.searchsorted(cuts, np.cumsum([len(part.encode()) + 1 for part in parts]), "right").tolist()
        return [written_out(groups[i:j]) for i, j in zip([0, *last], last)]

    def _learn(self, parts: set[str]) -> None:
        if len(self.known) > MAX_REMEMBERED // 2:
            self.older, self.known = self.known, {}
        new = parts.difference(self.known)
        self.known.update((x, self.older[x]) for x in new.intersection(self.older))
        # Parts that white space ends or begins would run into the next one.
        new.difference_update(self.older)
        plain = [x for x in new if x and not x[0].isspace() and not x[-1].isspace()]
        for at in range(0, len(plain), 200):
            some = plain[at : at + 200]
            self.known.update(zip(some, self.align_parts(some)))
        self.known.update((x, self.align_parts([x])[0]) for x in new.difference(plain))

    def align(self, texts: list[str]) -> list[tuple[int, int, int, int, str, np.ndarray, np.ndarray]]:
        """The fields of ``ALIGNMENT`` for each text."""
        split = [parts_of(x) if x else [] for x in texts]
        self._learn(set().union(*split))
        aligned = [self._of_parts([self.known[x] for x in parts]) for parts in split]
        for x in [x for x in self.known.keys() & set().union(*split) if len(x) > MAX_LENGTH]:
            del self.known[x]
        return aligned

    def _of_parts(self, found: list[Aligned | None]) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        if not found or None in found:
            return 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        n_a, n_b, n_groups, written, links = zip(*found)
        pairs, each = np.frombuffer(b"".join(links), np.int64).reshape(-1, 2).T
        pairs, where = np.unique(pairs, return_inverse=True)
        times = np.zeros(len(pairs), np.int64)
        np.add.at(times, where, each)
        return sum(n_a), sum(n_b), sum(n_groups), int(each.sum()), ";".join(written), pairs, times


_loaded: dict[tuple[str, bytes], Aligner] = {}


def _aligner(definition: str, model: bytes) -> Aligner:
    """One pair of tokenizers for each Python worker, which serves many tasks."""
    if (definition, model) not in _loaded:
        _loaded.clear()
        _loaded[definition, model] = Aligner(definition, model)
    return _loaded[definition, model]


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *rows])))


def align_tokens(docs: DataFrame, definition: str, model: bytes, text: str = "text") -> DataFrame:
    """Add the struct column ``alignment`` (``ALIGNMENT``): how the tokens of two tokenizers cover each text.

    Both encode a space followed by the whole text; strings of special tokens are plain
    text. ``groups`` reads ``a1,a2|b1;a3|b2,b3``. ``pairs`` holds each linked pair of ids
    once, as ``a * 2**32 + b``, and ``times`` how often it is linked. A text that is
    missing, empty, or not spelled out exactly by the tokens of both has zeros, an empty
    ``groups`` and no pairs. All rows and columns stay; if ``alignment`` is taken, the new
    column gets an underscore.
    """
    (name,) = unused(docs, "alignment")
    names = [*docs.columns, name]
    at = names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition, model)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                *counts, groups, pairs, times = zip(*aligner.align([x or "" for x in some.column(at).to_pylist()]))
                found = pa.StructArray.from_arrays(
                    [*(pa.array(x, pa.int64()) for x in counts), pa.array(groups, pa.string()), _lists(pairs), _lists(times)],
                    names=["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])
                yield pa.RecordBatch.from_arrays([*some.columns, found], names=names)

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(name, DataType.fromDDL(ALIGNMENT))]))


def with_link_counts(rows: DataFrame, pairs: str = "pairs", times: str = "times", max_broadcast: int = MAX_BROADCAST_PAIRS) -> DataFrame:
    """Replace the columns of linked pairs by what the whole table says about them.

    A pair's count is the number of rows that hold it. ``n_best`` is the number of links
    of a row whose pair has the highest count among the pairs of its first id, ties
    included; ``count_sum`` adds up the counts of all links. Rows without pairs get
    zeros. Repeated rows stay and count each.
    """
    spark = rows.sparkSession
    row, pair, n, documents, best, first, n_best, count_sum = unused(
        rows, "row", "pair", "n", "documents", "best", "first", "n_best", "count_sum")
    path = f"{checkpoint_dir(spark)}/linked-{uuid4().hex[:12]}"
    rows.withColumn(row, F.monotonically_increasing_id()).write.parquet(f"{path}/rows")
    kept = spark.read.parquet(f"{path}/rows")
    links = kept.select(row, F.explode(F.arrays_zip(F.col(pairs).alias(pair), F.col(times).alias(n))).alias("x")).select(row, "x.*")

    links.groupBy(pair).agg(F.count(F.lit(1)).alias(documents)).write.parquet(f"{path}/pairs")
    counted = spark.read.parquet(f"{path}/pairs").withColumn(first, F.shiftright(pair, 32))
    highest = broadcast_if_small(counted.groupBy(first).agg(F.max(documents).alias(best)))
    rated = counted.join(highest, first).select(pair, documents, (F.col(documents) == F.col(best)).alias(best))
    # At most max_broadcast pairs can each have more than this share of all links.
    share = (counted.agg(F.sum(documents)).first()[0] or 0) / max_broadcast
    common, rare = F.broadcast(rated.where(F.col(documents) > share)), rated.where(F.col(documents) <= share)
    found = links.join(common, pair).unionByName(links.join(common.select(pair), pair, "left_anti").join(rare, pair))
    sums = found.groupBy(row).agg(
        F.sum(F.when(F.col(best), F.col(n)).otherwise(0)).alias(n_best), F.sum(F.col(n) * F.col(documents)).alias(count_sum))
    return kept.drop(pairs, times).join(sums, row, "left").drop(row).fillna(0, [n_best, count_sum])
