"""Near-duplicate documents by ProbMinHash sketches, banding and exact verification.

A text is its five-word shingles. One that repeats weighs a little more, by the
logarithm of its count, so that texts which differ in repetition stay close, as they are
by the exact comparison of sets that decides. For every shingle a Poisson process with that rate sends arrivals to the registers of a
sketch; a register keeps the shingle that arrives first. Two texts then agree in a
register with their probability Jaccard similarity. A shingle's process stops as
soon as it is later than every register, so most shingles need one or two draws.

Texts that agree in all registers of a band share a bucket. A bucket's members are
compared with its most connected text first (the one in the fullest buckets, which
is the original where copies were made of one). Members that are not linked to it are then
dealt by pairs of registers into groups with a new centre each. Links join texts to classes
transitively. Then texts that share a large bucket but no class are all compared with each other, block
by block. So any two similar texts of such a bucket share a class. A group of copies has one
class by then, so the work grows with the number of texts, not with the square of such a group; only
many texts that are nearly similar enough take more. Each comparison is exact, on the two texts'
shingle sets.

Similar texts can still miss each other, in a small bucket or in every band. But two sets that are similar enough always share
some of their first fifth, in whatever order all shingles are put. So last, texts of different classes
that share enough of their first shingles are compared too, and no similar texts are left apart. The
order puts frequent shingles at the end, so that few other texts share a text's first ones.

Equal texts count once throughout, however many documents hold them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credere.functions.joins import broadcast_if_small
from credere.llm.common import saved, unused

SHINGLE = 5
SIMILARITY = 0.8
#: Texts with similarity 0.8 miss each other in all 20 bands of 5 with probability 0.0004.
BANDS, ROWS = 20, 5
#: Shingles of centres that are broadcast, 32 MB.
MAX_BROADCAST_SHINGLES = 4_000_000
#: Shingles sketched together; bounds a task's arrays.
CHUNK = 200_000
#: Texts of a bucket that are compared with as many others at a time; bounds a group's rows.
BLOCK = 1000
#: Texts in a bucket from which on they are compared there.
LARGE_BUCKET = 100
#: Shingles that similar texts share at least among their first ones (all, if they have fewer in common).
SHARED = 4
#: Frequent shingles occur in more than ``FREQUENT`` of about so many texts. They only decide the order of
#: shingles, so the links found don't depend on them.
ORDERING_TEXTS, FREQUENT = 10_000, 4
#: First shingles that are matched in one group, and the bytes kept of each.
GROUP_SHINGLES, KEY_BYTES = 2_000_000, 5

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """The 64-bit finaliser of the SplitMix generator."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, hashes: dict) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a text and their counts. Case and white space don't matter; a text
    of fewer than five words is one shingle."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(h) - SHINGLE + 1)
    keys = np.full(n, len(h) if len(h) < SHINGLE else 0, np.uint64)
    for j in range(min(SHINGLE, len(h))):
        keys = _mix(keys * _GOLDEN + h[j : j + n])
    return np.unique(keys, return_counts=True)


def prob_minhash(doc: np.ndarray, element: np.ndarray, weight: np.ndarray, docs: int, size: int) -> np.ndarray:
    """Sketches of ``docs`` weighted sets, given as parallel arrays of set number, element and weight."""
    first = np.full(docs * size, np.inf)
    winner = np.zeros(docs * size, np.uint64)
    time = np.zeros(len(doc))
    draw = 0
    while len(doc):
        draw += 1
        bits = _mix(element + np.uint64(draw * int(_GOLDEN) % 2**64))
        time = time - np.log(((bits >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52) / weight
        register = doc * size + (_mix(bits) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = time == first[register]
        winner[register[won]] = element[won]
        open_ = time < first.reshape(docs, size).max(axis=1)[doc]
        doc, element, weight, time = doc[open_], element[open_], weight[open_], time[open_]
    return winner.reshape(docs, size)


def _packed(numbers: np.ndarray) -> np.ndarray:
    """The lowest bytes of each number, one row for each."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]


def _unpacked(packed: bytes) -> np.ndarray:
    numbers = np.zeros((len(packed) // KEY_BYTES, 8), np.uint8)
    numbers[:, :KEY_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, KEY_BYTES)
    return numbers.view("<u8")[:, 0].astype(np.int64)


def first_shingles(keys: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """So many of a text's ascending shingles, frequent ones last, that any similar text has ``SHARED`` of them
    among its own."""
    size = len(keys) - math.ceil(SIMILARITY * len(keys) - 1e-9) + SHARED
    if len(frequent):
        often = frequent[np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)] == keys
        if often.any():
            keys = np.concatenate([keys[~often], keys[often]])
    return keys[:size]


def _sketches(frequent: np.ndarray) -> Callable[[pd.Series], pd.DataFrame]:
    """A function that gives for each text its ``sketch`` (the key of every band, then one register of every
    band), its number of shingles and its packed first shingles."""

    def sketches(texts: pd.Series) -> pd.DataFrame:
        hashes, out, pending, held = _WordHashes(), [], [], 0
        sizes, first = [], []

        def sketch() -> None:
            lengths = [len(k) for k, _ in pending]
            doc = np.repeat(np.arange(len(pending)), lengths)
            found = prob_minhash(doc, np.concatenate([k for k, _ in pending]),
                                 1 + np.log(np.concatenate([c for _, c in pending])), len(pending), BANDS * ROWS)
            bands = found.reshape(len(pending), BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
            for j in range(ROWS):
                keys = _mix(keys * _GOLDEN + bands[:, :, j])
            out.extend(np.concatenate([keys, bands[:, :, 0]], axis=1).astype(np.int64))
            pending.clear()

        for text in texts:
            pending.append(shingles(text, hashes))
            keys = pending[-1][0]
            sizes.append(len(keys))
            first.append(_packed(first_shingles(keys, frequent)).tobytes())
            held += len(keys)
            if held > CHUNK or len(pending) >= 2000:
                sketch()
                held = 0
        if pending:
            sketch()
        return pd.DataFrame({"sketch": pd.Series(out, dtype=object), "size": sizes, "first": first})

    return sketches


def _shingle_sets(texts: pd.Series) -> pd.Series:
    hashes = _WordHashes()
    return pd.Series([shingles(x, hashes)[0].astype(np.int64) for x in texts], dtype=object)


def _text_key(text: str) -> Column:
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of an undirected graph with links ``a``, ``b``.

    Each round every node takes the smallest label among its neighbours, then the
    label of its label, so chains shorten by half or more.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        taken = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        jump = labels.select(F.col("node").alias("new"), F.col("component").alias("next"))
        moved = saved(taken.join(jump, "new", "left").select("node", "old", F.least("new", "next").alias("component")))
        labels = moved.select("node", "component")
        if moved.where("old != component").isEmpty():
            return labels


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` of a text ``a`` and a centre ``b`` with their similarity.

    Many texts share a centre. So the sets of centres are broadcast where they are small together, and
    no text's set travels once for each of its centres. Where there are few pairs, they go to the sets.
    """
    a_set = sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"))
    nodes = broadcast_if_small(saved(pairs.select(F.col("b").alias("node")).distinct()))
    centres = sets.join(nodes, "node").select(F.col("node").alias("b"), F.col("shingles").alias("b_set"))
    sizes = sets.select("node", F.size("shingles").alias("size")).join(nodes, "node")
    light = (sizes.agg(F.sum("size")).first()[0] or 0) <= MAX_BROADCAST_SHINGLES
    common = F.size(F.array_intersect("a_set", "b_set"))
    return a_set.join(broadcast_if_small(pairs), "a").join(F.broadcast(centres) if light else centres, "b").select(
        "a", "b", (common / (F.size("a_set") + F.size("b_set") - common)).alias("similarity"),
    )


def _links(compared: DataFrame) -> DataFrame:
    return compared.where(F.col("similarity") >= SIMILARITY).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def _links_to_new_centres(shared: DataFrame, centres: DataFrame, links: DataFrame, sets: DataFrame, registers: DataFrame) -> DataFrame:
    """``links`` and those of texts that are linked to no centre of their bucket with new centres.

    ``shared`` has the ``band`` and ``node`` of each bucket's members, ``centres`` the ``band`` and
    ``b`` of its first centre, ``registers`` an array for each ``node``. The members left over are dealt
    by every two neighbouring registers, and each group so made has a centre.
    """
    faced = shared.select("band", "node").join(broadcast_if_small(centres), "band").select(
        "band", "node", "b", F.least("node", "b").alias("lo"), F.greatest("node", "b").alias("hi"))
    known = links.select(F.col("a").alias("lo"), F.col("b").alias("hi"))
    left = faced.where("node != b").join(known, ["lo", "hi"], "left_anti").select("node").distinct()
    # A text is in as many groups as it has registers, however many buckets hold it.
    following = F.concat(F.slice("registers", 2, BANDS - 1), F.slice("registers", 1, 1))
    deals = F.zip_with("registers", following, lambda x, y: F.xxhash64(x, y))
    dealt = saved(left.join(registers, "node").select("node", F.posexplode(deals).alias("i", "register")).select(
        "node", F.xxhash64("i", "register").alias("deal")))
    drawn = F.struct(F.xxhash64("node", "deal").alias("draw"), "node")
    chosen = dealt.groupBy("deal").agg(F.min(drawn)["node"].alias("b"), F.count("*").alias("size")).where("size > 1")
    pairs = dealt.join(broadcast_if_small(saved(chosen.select("deal", "b"))), "deal").where("node != b").select(F.col("node").alias("a"), "b")
    return saved(links.union(_links(_verified(saved(pairs.distinct()), sets))).distinct())


def _similar_pairs(part: pd.DataFrame) -> pd.DataFrame:
    """Links between the texts of ``part`` that are ``apart`` from their bucket's main class and the others, across classes."""
    rows, others = part[part["apart"]], part[~part["apart"]]
    found: list[tuple] = []
    if len(rows) and len(others):
        sizes = others["shingles"].map(len).to_numpy()
        starts = np.cumsum(sizes) - sizes
        words, places = np.unique(np.concatenate(others["shingles"].to_list()), return_inverse=True)
        nodes, classes = others["node"].to_numpy(), others["component"].to_numpy()
        for node, own, shingles_ in zip(rows["node"], rows["component"], rows["shingles"]):
            at = np.minimum(np.searchsorted(words, shingles_), len(words) - 1)
            held = np.zeros(len(words), np.int64)
            held[at[words[at] == shingles_]] = 1
            common = np.add.reduceat(held[places], starts)
            alike = common / (sizes + len(shingles_) - common) >= SIMILARITY
            found += [(min(node, nodes[i]), max(node, nodes[i])) for i in np.flatnonzero(alike) if classes[i] != own]
    return pd.DataFrame(found, columns=["a", "b"])


def _links_between_classes(shared: DataFrame, centres: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between texts that share a bucket but no class.

    ``classes`` has the ``component`` of each linked ``node``. Every member has met its bucket's centre, so only the
    others are compared: those outside the bucket's largest class with all. Large buckets are
    cut into blocks, and each two blocks are a group of their own.
    """
    others = shared.select("band", "node").join(broadcast_if_small(centres), "band").where("node != b").select("band", "node")
    placed = saved(others.join(classes.select("node", "component"), "node", "left").select(
        "band", "node", F.coalesce("component", "node").alias("component")))
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    mixed = saved(sizes.groupBy("band").agg(
        F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("classes")).where("classes > 1").select(
        "band", F.col("main.component").alias("main"), F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("rows"), F.ceil(F.col("n") / BLOCK).alias("columns")))
    members = placed.join(broadcast_if_small(mixed), "band")

    def dealt(apart: bool, own: str, other: str) -> DataFrame:
        """Each text in a block of its side, once for each block of the other side."""
        block = F.pmod(F.xxhash64("node"), own).alias(own)
        return members.where("component != main" if apart else "true").select(
            "band", "node", "component", F.lit(apart).alias("apart"), block, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))

    sides = dealt(True, "rows", "columns").unionByName(dealt(False, "columns", "rows"))
    compared = sets.join(broadcast_if_small(sides), "node").groupBy("band", "rows", "columns")
    return saved(compared.applyInPandas(_similar_pairs, "a binary, b binary").distinct())


def _frequent_shingles(docs: DataFrame, text: str) -> np.ndarray:
    """Shingles that many texts hold, ascending, by a look at some of the texts. Only the lower half of all
    shingles is looked at, as a text's first ones are among its lowest."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _WordHashes()
        for batch in batches:
            found = np.concatenate([shingles(x, hashes)[0] for x in batch["text"]]).view(np.int64)
            words, n = np.unique(found[found >= 0], return_counts=True)
            yield pd.DataFrame({"shingle": words, "n": n})

    every = max(1, docs.count() // ORDERING_TEXTS)
    some = docs.select(F.col(text).alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(every)) == 0)
    counted = some.mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return np.sort(counted.where(F.col("n") > FREQUENT).toPandas()["shingle"].to_numpy(np.int64)).view(np.uint64)


def _shared_first_shingles(members: DataFrame) -> DataFrame:
    """``key``, ``text`` number and ``place`` in that text of first shingles that several texts hold. Places
    beyond 65,535 are given as that."""
    parts = max(1, math.ceil((members.agg(F.sum(F.length("first"))).first()[0] or 0) / KEY_BYTES / GROUP_SHINGLES))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = _unpacked(b"".join(batch["first"]))
            sizes = batch["first"].map(len).to_numpy() // KEY_BYTES
            texts = np.repeat(batch["number"].to_numpy(), sizes)
            places = np.minimum(np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes), 65535).astype(np.uint16)
            part = keys % parts
            order = np.argsort(part, kind="stable")
            found, starts = np.unique(part[order], return_index=True)
            ends = np.append(starts[1:], len(order))
            columns = {"keys": _packed(keys[order]), "texts": _packed(texts[order]), "places": places[order]}
            yield pd.DataFrame({"part": found} | {
                name: [values[i:j].tobytes() for i, j in zip(starts, ends)] for name, values in columns.items()})

    def match(part: pd.DataFrame) -> pd.DataFrame:
        keys, texts = (_unpacked(b"".join(part[x])) for x in ("keys", "texts"))
        order = np.argsort(keys)
        again = np.diff(keys[order]) == 0
        some = order[np.append(again, False) | np.append(False, again)]
        found = pd.DataFrame({"key": keys[some], "text": texts[some], "place": np.frombuffer(b"".join(part["places"]), np.uint16)[some]})
        found = found.drop_duplicates(["key", "text"])
        return found[found.duplicated("key", keep=False)]

    dealt = members.select("number", "first").mapInPandas(deal, "part long, keys binary, texts binary, places binary")
    return dealt.groupBy("part").applyInPandas(match, "key long, text long, place int")


def _links_without_bucket(members: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """All links between texts of different classes, by their first shingles.

    ``members`` has ``node``, its ``number``, ``size`` and ``first`` shingles, ``classes`` the ``component``
    of each linked ``node``, ``texts`` the ``text`` of each ``node``.

    A shingle that two texts share cuts both in two, and they have no more in common than the smaller part on
    either side. What they share beyond their first shingles is at most the rest of the larger one. So most texts
    that are not similar are told apart by the places and the number of the first shingles they share.
    """
    known = members.select("node", "number", "size").distinct().join(classes.select("node", "component"), "node", "left").select(
        F.col("number").alias("text"), F.xxhash64("node").alias("id"), "size", F.xxhash64(F.coalesce("component", "node")).alias("component"))
    placed = saved(_shared_first_shingles(members).join(known, "text").drop("text"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")
    apart = placed.join(mixed, "key")
    one, two = (apart.select("key", *[F.col(c).alias(f"{side}_{c}") for c in ("id", "size", "component", "place")]) for side in "ab")
    least = F.ceil((F.col("a_size") + F.col("b_size")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6)
    most = F.least("a_place", "b_place") + F.least(F.col("a_size") - F.col("a_place"), F.col("b_size") - F.col("b_place"))
    beyond = F.greatest(F.ceil(SIMILARITY * F.col("b_size") - 1e-9) - SHARED, F.lit(0))
    smaller = F.struct("a_size", "a_id") < F.struct("b_size", "b_id")
    near = one.join(two, "key").where(
        (F.col("a_size") >= SIMILARITY * F.col("b_size") - 1e-6) & (most >= least) & (F.col("a_component") != F.col("b_component")) & smaller)
    shared = near.groupBy("a_id", "b_id").agg(F.count("*").alias("n"), F.first(least - beyond).alias("least")).where("n >= least")
    found = saved(shared.select("a_id", "b_id"))
    ids = found.select(F.explode(F.array("a_id", "b_id")).alias("id")).distinct()
    nodes = saved(members.select(F.xxhash64("node").alias("id"), "node").join(broadcast_if_small(saved(ids)), "id").distinct())
    named = [broadcast_if_small(nodes.select(F.col("id").alias(f"{side}_id"), F.col("node").alias(side))) for side in "ab"]
    pairs = saved(found.join(named[0], "a_id").join(named[1], "b_id").select("a", "b"))
    return saved(_links(_verified(pairs, _sets_of(texts, nodes.select("node")))))


def _sets_of(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``shingles`` of each ``node`` in ``nodes``."""
    chosen = texts.select("node", "text").join(broadcast_if_small(nodes), "node").groupBy("node").agg(F.first("text").alias("text"))
    return saved(chosen.select("node", F.pandas_udf(_shingle_sets, "array<long>")("text").alias("shingles")))


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id`` (the smallest id of its class), ``links``
    (those that were needed to find the class of its text; 0 only without near-duplicates), ``text_key`` and ``class_key`` (digests of its text
    and of one text of its class).

    Missing and empty texts are equal to each other. Rows without an id belong to
    classes like any other; a class in which no row has an id has no ``class_id``.
    """
    sketched = docs.select(F.col(doc_id).alias("doc_id"), _text_key(text).alias("node"), F.col(text).alias("text"))
    sketch = F.pandas_udf(_sketches(_frequent_shingles(docs, text)), "sketch array<long>, size int, first binary")
    number = F.conv(F.substring(F.hex("node"), 1, 2 * KEY_BYTES), 16, 10).cast("long")
    members = saved(sketched.select("doc_id", "node", number.alias("number"), sketch("text").alias("s")).select("doc_id", "node", "number", "s.*"))
    bands = members.groupBy("node").agg(F.first("sketch").alias("sketch")).select(
        "node", F.explode(F.slice("sketch", 1, BANDS)).alias("band"))
    full = bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = saved(bands.join(full, "band"))
    fullness = shared.groupBy("node").agg(F.sum("size").alias("fullness"))
    ranked = shared.join(fullness, "node")
    centres = ranked.groupBy("band").agg(F.max(F.struct("fullness", "node"))["node"].alias("b"))
    pairs = saved(shared.select("band", F.col("node").alias("a")).join(centres, "band").where("a != b").select("a", "b").distinct())

    compared = shared.select("node").distinct()
    sets = _sets_of(sketched, compared)
    registers = members.join(broadcast_if_small(compared), "node").groupBy("node").agg(
        F.slice(F.first("sketch"), BANDS + 1, BANDS).alias("registers"))
    links = _links_to_new_centres(shared, centres, saved(_links(_verified(pairs, sets)).distinct()), sets, registers)
    classes = connected(links)
    # Small buckets are left to the last comparison, which finds their links too.
    large = shared.where(F.col("size") > LARGE_BUCKET)
    for find in (
        lambda: _links_between_classes(large, centres, classes, sets),
        lambda: _links_without_bucket(members, classes, sketched),
    ):
        more = find()
        if not more.isEmpty():
            links = saved(links.union(more))
            classes = connected(links)
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    classes = classes.join(degree, "node")
    placed = members.select("doc_id", "node").join(classes, "node", "left").select(
        "doc_id", "node", F.coalesce("component", "node").alias("component"), F.coalesce("links", F.lit(0)).alias("links"))
    named = placed.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return placed.join(named, "component").select(
        "doc_id", "class_id", "links", F.col("node").alias("text_key"), F.col("component").alias("class_key"))


def with_classes(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``class_key`` (named anew if taken): equal for near-duplicates, missing for texts
    without any and for texts without words.

    Few texts have near-duplicates, so only their digests are joined.
    """
    key, found = unused(docs, "text_key", "class_key")
    classes = near_duplicate_classes(docs.where(F.col(text).rlike(r"\S")).select(F.lit(0).alias("row"), F.col(text).alias("text")), "row", "text")
    repeated = saved(classes.groupBy("text_key", "class_key").agg(F.count("*").alias("rows")))
    several = repeated.groupBy("class_key").agg(F.sum("rows").alias("rows")).where("rows > 1").select("class_key")
    keys = saved(repeated.join(several, "class_key").select(F.col("text_key").alias(key), F.hex("class_key").alias(found)))
    return docs.withColumn(key, _text_key(text)).join(broadcast_if_small(keys), key, "left").drop(key)


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row for each class: that of the smallest id, rows without an id last."""
    key, number = unused(docs, "text_key", "kept_id")
    classes = saved(near_duplicate_classes(docs, doc_id, text))
    repeated = not classes.groupBy("doc_id", "text_key").count().where("count > 1").isEmpty()
    earliest = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key"))
    chosen = classes.groupBy("class_key").agg(earliest.alias("row")).select(
        F.col("row.doc_id").alias(number), F.col("row.text_key").alias(key))
    with_key = docs.withColumn(key, _text_key(text))
    found = with_key.join(
        broadcast_if_small(chosen), (with_key[key] == chosen[key]) & with_key[doc_id].eqNullSafe(chosen[number]), "left_semi")
    return (found.dropDuplicates([doc_id, key]) if repeated else found).drop(key)
