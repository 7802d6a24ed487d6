"""Token-id files: concatenated ids with Elias-Fano encoded document boundaries.

A file set is a Parquet folder whose rows are blocks. A block holds the ids of
consecutive documents, end to end, as little-endian unsigned integers of 2 or 4
bytes, the documents' own ids, and where each document ends. The ends are kept in
Elias-Fano form: the low bits of each end as they are, the high parts in unary, so a
boundary takes about two bits more than the logarithm of the mean document length.
Every 256th place in the unary part is noted, which makes the end of any one document
available without decoding the others.

Blocks are in ascending order of document id, within and across partitions.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

END_ID = 2
#: A block is closed once it has so many token ids or documents.
BLOCK_IDS, BLOCK_DOCS = 1_000_000, 50_000
#: Places in the unary part that are noted.
SELECT_EVERY = 256
#: Words whose ids a Python worker remembers.
MAX_REMEMBERED = 1_000_000

BLOCKS = (
    "part int, block int, first_id long, n_ids long, id_bytes int, doc_ids array<long>, ids binary, "
    "low_width int, low binary, high binary, samples binary"
)
INDEX = "part int, doc_id long, start_in_part long, n_tokens long, ids_crc32 long"


@dataclass(frozen=True)
class Boundaries:
    """Ascending numbers in Elias-Fano form."""

    size: int
    low_width: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def of(cls, ends: np.ndarray) -> Boundaries:
        n = len(ends)
        width = max(0, int(ends[-1]) // n).bit_length() - 1 if n else 0
        width = max(width, 0)
        low = (ends[:, None] >> np.arange(width)) & 1
        places = (ends >> width) + np.arange(n)
        unary = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        unary[places] = 1
        pack = lambda bits: np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(n, width, pack(low), pack(unary), places[::SELECT_EVERY].astype("<u4").tobytes())

    def all(self) -> np.ndarray:
        """Every number."""
        places = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.size * self.low_width, bitorder="little")
        low = bits.reshape(self.size, self.low_width).astype(np.int64) @ (1 << np.arange(self.low_width, dtype=np.int64))
        return ((places - np.arange(self.size)) << self.low_width) + low

    def select(self, i: int) -> int:
        """The number at position ``i``, found from the nearest noted place."""
        place = int(np.frombuffer(self.samples, "<u4")[i // SELECT_EVERY])
        left = i % SELECT_EVERY
        byte, skip = divmod(place, 8)
        while True:
            bits = np.unpackbits(np.frombuffer(self.high, np.uint8, min(64, len(self.high) - byte), byte), bitorder="little")
            ones = np.flatnonzero(bits[skip:]) + skip
            if left < len(ones):
                place = byte * 8 + int(ones[left])
                break
            left, byte, skip = left - len(ones), byte + 64, 0
        start = i * self.low_width
        window = int.from_bytes(self.low[start // 8 : (start + self.low_width + 7) // 8], "little")
        return ((place - i) << self.low_width) + (window >> start % 8 & ((1 << self.low_width) - 1))


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer never joins a word with what stands before its space. So the ids
    of a text are those of its parts between single spaces; texts with other runs of
    white space beside a space are encoded whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        top = max(vocabulary.values(), default=0)
        self.dtype = np.dtype("<u2" if max(top, END_ID) < 2**16 else "<u4")
        self.opens = np.zeros(top + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.known: dict[str, bytes | None] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype) for x in found]

    def _learn(self, words: list[str]) -> None:
        """Note the ids of new words, each with its space, from lines made of many words."""
        plain = [w for w in words if w and not w[0].isspace() and not w[-1].isspace()]
        self.known.update(dict.fromkeys(set(words).difference(plain)))
        for k in range(0, len(plain), 20_000):
            some = plain[k : k + 20_000]
            ids = np.concatenate(self._encode([" " + " ".join(some[i : i + 200]) for i in range(0, len(some), 200)]))
            raw, edges = ids.tobytes(), (np.append(np.flatnonzero(self.opens[ids]), len(ids)) * self.dtype.itemsize).tolist()
            self.known.update((w, raw[a:b]) for w, a, b in zip(some, edges[:-1], edges[1:], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes of ``dtype``."""
        split = [x.split(" ") for x in texts]
        if len(self.known) > MAX_REMEMBERED:
            self.known.clear()
        self._learn(sorted(set().union(*(w[1:] for w in split)).difference(self.known)))
        get = self.known.__getitem__
        parts = [list(map(get, w[1:])) for w in split]
        whole = [None in p or w[0][-1:].isspace() for p, w in zip(parts, split)]
        heads = self._encode([x if direct else w[0] for x, w, direct in zip(texts, split, whole)])
        return [h.tobytes() + (b"" if direct else b"".join(p)) for h, p, direct in zip(heads, parts, whole)]


_encoders: dict[str, Encoder] = {}


def _encoder(definition: str) -> Encoder:
    """One encoder for each Python worker, which serves many tasks."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = Encoder(definition)
    return _encoders[definition]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text", end_id: int = END_ID
) -> None:
    """Encode every text, add ``end_id`` and write the ids to the new folder ``path`` (shared storage).

    ``tokenizer_file`` is a byte-level BPE definition that the driver can read. A
    missing text is empty. Rows without an id come first; equal ids are ordered by
    text.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = _encoder(definition), TaskContext.get().partitionId()
        end = np.array([end_id], encoder.dtype).tobytes()
        width, number, first = encoder.dtype.itemsize, 0, 0
        ids: list[bytes] = []
        names: list[int | None] = []
        held = 0

        def block() -> pd.DataFrame:
            nonlocal number, first, held
            ends = np.cumsum([len(x) // width for x in ids])
            b = Boundaries.of(ends)
            row = (part, number, first, int(ends[-1]), width, list(names), b"".join(ids), b.low_width, b.low, b.high, b.samples)
            number, first, held = number + 1, first + int(ends[-1]), 0
            ids.clear()
            names.clear()
            return pd.DataFrame([row], columns=[x.split()[0] for x in BLOCKS.split(", ")])

        for batch in batches:
            for k in range(0, len(batch), 1000):
                some = batch.iloc[k : k + 1000]
                encoded = encoder.encode([x or "" for x in some["text"]])
                for name, raw in zip(some["doc_id"], encoded):
                    ids.append(raw + end)
                    names.append(None if pd.isna(name) else int(name))
                    held += len(ids[-1]) // width
                    if held >= BLOCK_IDS or len(ids) >= BLOCK_DOCS:
                        yield block()
        if ids:
            yield block()

    # Ids travel as text, since pandas would turn a column of numbers with gaps into floats.
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = named.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text")).select(
        F.col("doc_id").cast("string").alias("doc_id"), "text")
    ordered.mapInPandas(blocks, BLOCKS).write.option("parquet.block.size", 32 << 20).parquet(path)


def read_boundaries(row) -> Boundaries:
    """The document ends of one block."""
    return Boundaries(len(row.doc_ids), int(row.low_width), bytes(row.low), bytes(row.high), bytes(row.samples))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    and ``ids_crc32`` over its ids as little-endian 32-bit integers."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.frombuffer(row.ids, f"<u{row.id_bytes}").astype("<u4")
                ends = read_boundaries(row).all()
                starts = np.append(0, ends[:-1])
                yield pd.DataFrame({
                    "part": row.part,
                    "doc_id": pd.array([None if pd.isna(x) else int(x) for x in row.doc_ids], dtype="Int64"),
                    "start_in_part": starts + row.first_id, "n_tokens": ends - starts,
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)],
                })

    stored = spark.read.schema(BLOCKS).parquet(path)
    # One row for each partition that was written.
    sizes = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("part", before.alias("before"))
    return stored.mapInPandas(index, INDEX).join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids_crc32")
