"""Packing documents into fixed-length training sequences.

Best fit: the largest pieces first, each into the open sequence with the least room
that still takes it. A sequence also carries a bitmap of the sources that it holds
in full number and one of its clusters of copies; a piece that meets its own source
or cluster there moves on to the next larger room, until a compatible sequence is
found or a new one is opened.

Spark deals the documents at random into groups of bounded size, and each group is
packed by itself; a group fills hundreds of sequences, so its last, half-empty ones
weigh little.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credere.llm.common import WORD

#: Tokens (words) in a sequence.
CAPACITY = 2048
#: Documents of one source that a sequence takes.
PER_SOURCE = 2
#: Characters, about, in a group that is packed together.
GROUP_CHARS = 8_000_000

PIECES = (
    "sequence_id long, slot int, doc_id long, source string, piece int, first_token long, n_tokens int, text string"
)
_WORD = re.compile(WORD)


def best_fit(
    sizes: Sequence[int], sources: Sequence, clusters: Sequence, capacity: int = CAPACITY, per_source: int = PER_SOURCE
) -> list[int]:
    """The bin of each item. Sizes are at most ``capacity``. Items of equal, not-None cluster never
    share a bin; at most ``per_source`` items of a source do."""
    source_bit = {s: 1 << i for i, s in enumerate(dict.fromkeys(sources))}
    repeated = (c for c, n in Counter(clusters).items() if n > 1 and c is not None)
    cluster_bit = {c: 1 << i for i, c in enumerate(repeated)}
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set when a bin has room r
    full: list[int] = []
    held: list[int] = []
    counts: list[Counter] = []
    found = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, source = sizes[item], source_bit[sources[item]]
        cluster = cluster_bit.get(clusters[item], 0)
        larger, room, chosen = rooms >> size << size, capacity, None
        while larger and chosen is None:
            lowest = larger & -larger
            room = lowest.bit_length() - 1
            chosen = next((b for b in by_room[room] if not (full[b] & source or held[b] & cluster)), None)
            larger ^= lowest
        if chosen is None:
            chosen, room = len(full), capacity
            full.append(0)
            held.append(0)
            counts.append(Counter())
        else:
            by_room[room].remove(chosen)
            if not by_room[room]:
                rooms ^= 1 << room
        by_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
        held[chosen] |= cluster
        counts[chosen][source] += 1
        if counts[chosen][source] >= per_source:
            full[chosen] |= source
        found[item] = chosen
    return found


def pieces_of(text: str | None, capacity: int = CAPACITY) -> list[tuple[int, str]]:
    """Word count and text of the pieces of at most ``capacity`` words that ``text`` consists of; joined,
    they give the text back. Spaces stay with the word before. A text without words is one piece."""
    text = text or ""
    n = len(text.encode("utf-8", "surrogatepass").split())
    if n <= capacity:
        return [(n, text)]
    cuts = [m.start() for i, m in enumerate(_WORD.finditer(text)) if i % capacity == 0][1:]
    edges = [0, *cuts, len(text)]
    return [(min(capacity, n - i * capacity), text[a:b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def pack_documents(
    docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", cluster: str | None = None,
    capacity: int = CAPACITY, per_source: int = PER_SOURCE, group_chars: int = GROUP_CHARS,
) -> DataFrame:
    """One row per piece of a document: its sequence, its slot there, the document, the piece's number,
    first token and length, and its text.

    Documents longer than a sequence are cut into pieces. ``cluster`` names a column
    of copy classes; without it, documents with the same words are copies. Missing
    and empty texts take a slot of no tokens; missing ids and sources stay missing.
    """
    copies = F.col(cluster).cast("string") if cluster else F.md5(F.lower(F.regexp_replace(text, r"\s+", " ")).cast("binary"))
    chars = docs.agg(F.sum(F.length(text))).first()[0] or 0
    groups = max(1, -(-chars // group_chars))
    dealt = docs.select(
        F.pmod(F.xxhash64(doc_id, text), F.lit(groups)).alias("group"), F.col(doc_id).cast("long").alias("doc_id"),
        F.col(source).cast("string").alias("source"), copies.alias("cluster"), F.col(text).alias("text"))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "cluster"], kind="stable")
        items = [
            (i, number, number * capacity, size, part)
            for i, whole in enumerate(rows["text"]) for number, (size, part) in enumerate(pieces_of(whole, capacity))
        ]
        row = [x[0] for x in items]
        own = {name: rows[name].astype(object).where(rows[name].notna(), None).tolist() for name in ("doc_id", "source", "cluster")}
        bins = best_fit([x[3] for x in items], [own["source"][i] for i in row], [own["cluster"][i] for i in row], capacity, per_source)
        out = pd.DataFrame({
            "sequence_id": [(int(key[0]) << 32) + b for b in bins], "slot": 0,
            "doc_id": pd.array([None if own["doc_id"][i] is None else int(own["doc_id"][i]) for i in row], dtype="Int64"),
            "source": [own["source"][i] for i in row], "piece": [x[1] for x in items],
            "first_token": [x[2] for x in items], "n_tokens": [x[3] for x in items], "text": [x[4] for x in items],
        })
        out["slot"] = out.groupby("sequence_id").cumcount()
        return out

    return dealt.groupBy("group").applyInPandas(pack, PIECES)
