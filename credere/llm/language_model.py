"""Log-probability of texts under a hashed maximum-entropy model.

A token's probability is that of its class given the context, times that of the token
within its class. The class part is a softmax over hashed features: the last token,
the one before, the one before that, and the last two together. The part within the
class is the token's smoothed frequency. Frequent tokens are classes of their own; the
others are grouped by how they begin, so a word never seen before has a class too.

Training makes one pass over the training texts. Every task runs gradient steps from the
common weights on its own texts, and the results are averaged, weighted by tokens; this
happens in a few rounds over disjoint parts of the texts. Word counts cover all training
texts. The most frequent words, a fixed number, go to every task with the weights; the
rare ones are looked up by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credere.llm.common import saved

#: Frequent tokens with a class of their own, and classes for the rest.
OWN_CLASSES, SHARED_CLASSES = 24, 40
CLASSES = OWN_CLASSES + SHARED_CLASSES
#: The lowest bits of a token's hash, which hold its shared class.
CLASS_BITS = 63
#: The weight table has a row for so many training tokens, in powers of two between these bounds. A row
#: takes 256 bytes in use and 128 when sent, so the largest table takes 64 MB and 32 MB.
TOKENS_PER_ROW = 256
MIN_FEATURE_BITS, MAX_FEATURE_BITS = 14, 18
#: Words whose counts go to every task.
COMMON_WORDS = 400_000
ROUNDS = 2
#: Training tokens that a task has at least for each row of the weight table, as it sends the whole table.
TOKENS_PER_SENT_ROW = 32
#: Tokens in a gradient step, texts handled together, tokens counted together.
STEP_TOKENS, CHUNK_TEXTS, COUNT_TOKENS = 4096, 100, 4_000_000
RATE = 0.5

#: Stands for the end of a text. UTF-8 never has this byte.
END = b"\xff"
_LOWER = bytes(i + 32 if 65 <= i < 91 else i for i in range(256))
_GAPS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
#: A number for each byte, 0 for white space.
_LETTERS = np.where(_GAPS, np.uint64(0), np.random.default_rng(1).integers(1, 2**64, 256, np.uint64))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    odd = int(_ODD[0])
    return tuple(np.cumprod(np.full(size, x, np.uint64)) for x in (odd, pow(odd, -1, 2**64)))


def tokens_of(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of several texts end to end, and where each text starts.

    A text has its words, in lower case (A to Z only), then its end. A token is a 64-bit
    hash of its bytes, whose lowest bits are the shared class, a hash of the first three.
    """
    ends = b" " + END + b" "
    raw = b" " + b"".join([(x or "").encode("utf-8", "surrogatepass").translate(_LOWER) + ends for x in texts]) + b" "
    letters = np.frombuffer(raw, np.uint8)
    gaps = _GAPS[letters]
    first = np.flatnonzero(gaps[:-1] & ~gaps[1:]) + 1
    if not len(first):
        return np.zeros(0, np.int64), first
    # The sum of letter times power of its place, brought to the same power for every place of a word.
    up, down = _powers(1 << len(raw).bit_length())
    hashes = np.add.reduceat(_LETTERS[letters] * up[: len(raw)], first) * down[first]
    third = np.where(gaps[first + 1], np.uint64(0), _LETTERS[letters[first + 2]])
    start = _LETTERS[letters[first]] * _ODD[0] + _LETTERS[letters[first + 1]] * _ODD[1] + third * _ODD[2]
    hashes = (hashes & ~np.uint64(CLASS_BITS)) | (start >> np.uint64(32)) % np.uint64(SHARED_CLASSES)
    after = np.flatnonzero(letters[first] == END[0]) + 1
    return hashes.view(np.int64), np.append(0, after[:-1])


@dataclass
class Model:
    """Everything that scoring needs besides the rare words; its size has an upper bound for any corpus."""

    own: np.ndarray  # hashes of the leading words, the most frequent first
    hashes: np.ndarray  # common words, ascending
    counts: np.ndarray
    class_sizes: np.ndarray  # tokens and types of each class, and one for words never seen
    tokens: int
    types: int
    weights: np.ndarray

    def contexts(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return contexts(hashes, starts, len(self.weights).bit_length() - 1)

    def kinds(self, hashes: np.ndarray) -> np.ndarray:
        """The class of each token."""
        kinds = OWN_CLASSES + (hashes & CLASS_BITS)
        for kind, word in enumerate(self.own):
            kinds[hashes == word] = kind
        return kinds

    def frequencies(self, hashes: np.ndarray) -> np.ndarray:
        """The training count of each token; -1 if it isn't common."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        words, places = np.unique(hashes, return_inverse=True)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, self.counts[at], -1)[places]


def feature_bits(tokens: int) -> int:
    """The weight table for so many training tokens has two to this power rows."""
    return min(max((tokens // TOKENS_PER_ROW).bit_length(), MIN_FEATURE_BITS), MAX_FEATURE_BITS)


def contexts(hashes: np.ndarray, starts: np.ndarray, bits: int) -> np.ndarray:
    """For each feature the row of the weight table that it has at each token."""
    place = np.arange(len(hashes)) - np.repeat(starts, np.diff(np.append(starts, len(hashes))))
    own = hashes.view(np.uint64)
    last, second, third = (np.where(place >= k, np.roll(own, k), np.uint64(k)) for k in (1, 2, 3))
    mixed = (last * _ODD[0], second * _ODD[1], third * _ODD[2], (last * _ODD[3] + second) * _ODD[0])
    return np.stack([(x >> np.uint64(64 - bits)).astype(np.uint16 if bits <= 16 else np.uint32) for x in mixed])


def class_logits(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each token's context the classes' log-odds against the likeliest class, so that their
    exponentials stay finite. The last weights hold always."""
    logits = np.take(weights, rows[0], axis=0)
    room = np.empty_like(logits)
    for feature in rows[1:]:
        logits += np.take(weights, feature, axis=0, out=room, mode="clip")
    logits += weights[-1]
    logits -= logits.max(axis=1, keepdims=True)
    return logits


def class_log_probs(weights: np.ndarray, rows: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Log10 probability of each token's class in its context."""
    logits = class_logits(weights, rows)
    chosen = logits[np.arange(len(kinds)), kinds]
    return (chosen - np.log(np.einsum("ij->i", np.exp(logits, out=logits)))) / np.float32(math.log(10))


def run_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of the rows of ``values`` from each place in ``first`` to the next. Most runs are one row."""
    lengths = np.diff(np.append(first, len(values)))
    sums, longer = np.take(values, first, axis=0), lengths > 1
    if longer.any():
        # Two floats are added as one complex number, which halves the additions.
        pairs = values[np.repeat(longer, lengths)].view(np.complex64)
        starts = np.cumsum(lengths[longer]) - lengths[longer]
        sums[longer] = np.add.reduceat(pairs, starts, axis=0).view(np.float32)
    return sums


def trainable(weights: np.ndarray) -> np.ndarray:
    """A copy that gradient steps can change. It is stored row by row: by default, a copy of one repeated row
    is stored by columns, and then each step takes many times as long."""
    return weights.astype(np.float32, order="C")


def descend(weights: np.ndarray, seen: np.ndarray, rows: np.ndarray, kinds: np.ndarray) -> None:
    """One gradient step; a row's rate falls with the number of times that it was used."""
    gradient = class_logits(weights, rows)
    np.exp(gradient, out=gradient)
    gradient /= np.einsum("ij->i", gradient)[:, None]
    gradient[np.arange(len(kinds)), kinds] -= 1
    # Rows are written back whole, as one value each, and all features use the same memory: both are much faster.
    whole = np.dtype((np.void, weights.itemsize * weights.shape[1]))
    table, room, ordered_room = weights.view(whole)[:, 0], np.empty_like(gradient), np.empty_like(gradient)
    for feature in rows:
        order = np.argsort(feature, kind="stable")
        ordered = feature[order]
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        used = ordered[first].astype(np.intp)
        lengths = np.diff(np.append(first, len(order)))
        seen[used] += lengths
        change = run_sums(np.take(gradient, order, axis=0, out=ordered_room, mode="clip"), first)
        change *= (RATE / np.sqrt(seen[used]))[:, None]
        updated = np.take(weights, used, axis=0, out=room[: len(used)], mode="clip")
        updated -= change
        table[used] = updated.view(whole)[:, 0]
    seen[-1] += len(kinds)
    weights[-1] -= RATE / np.sqrt(seen[-1]) * gradient.sum(axis=0)


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Some rows at a time, with their tokens and where each text starts."""
    for batch in batches:
        for at in range(0, len(batch), CHUNK_TEXTS):
            part = batch.iloc[at : at + CHUNK_TEXTS]
            yield part, *tokens_of(part["text"])


def count_words(texts: DataFrame) -> DataFrame:
    """``hash`` and count ``n`` of every distinct token of column ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []

        def found() -> pd.DataFrame:
            words, n = np.unique(np.concatenate([np.zeros(0, np.int64), *held]), return_counts=True)
            held.clear()
            return pd.DataFrame({"hash": words, "n": n})

        for _, hashes, _ in _chunks(batches):
            held.append(hashes)
            if sum(map(len, held)) > COUNT_TOKENS:
                yield found()
        yield found()

    return texts.select("text").mapInPandas(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _untrained(counts: DataFrame) -> tuple[Model, DataFrame]:
    """The model before training, and the counts of the words that are not common."""
    size = F.floor(F.log2("n") * 8).cast("int")
    sizes = sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True)
    room, least = COMMON_WORDS, 10**6
    for row in sizes:
        if row["count"] > room:
            break
        room, least = room - row["count"], row["size"]
    common = counts.where(size >= least).toPandas().sort_values(["n", "hash"], ascending=[False, True])
    leading = common.iloc[:OWN_CLASSES]
    own = leading["hash"].to_numpy(np.int64)
    kind = F.col("hash").bitwiseAND(CLASS_BITS) + OWN_CLASSES
    shared = counts.where(~F.col("hash").isin(own.tolist())).groupBy(kind.cast("int").alias("kind")).agg(F.sum("n").alias("n"), F.count("*").alias("types")).toPandas()
    class_sizes = np.ones(CLASSES)
    class_sizes[: len(own)] += leading["n"].to_numpy() + 1
    class_sizes[shared["kind"]] += shared["n"] + shared["types"]
    common = common.sort_values("hash")
    tokens = int(leading["n"].sum() + shared["n"].sum())
    return Model(
        own, common["hash"].to_numpy(np.int64), common["n"].to_numpy(np.int64), class_sizes,
        tokens, int(len(own) + shared["types"].sum()),
        np.zeros(((1 << feature_bits(tokens)) + 1, CLASSES), np.float16)), counts.where(size < least)


def train_round(texts: DataFrame, model: Model) -> np.ndarray:
    """New weights: every task descends from the model's weights on its own texts; the mean change counts.

    Weights and changes travel as 16-bit floats, which halves what the tasks hold and send. Tasks get
    neither word counts nor weights that are all zero.
    """
    share, shape = 1024, model.weights.shape
    before = model.weights if model.weights.any() else model.weights[:1]
    bare = replace(model, hashes=None, counts=None, weights=before)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start, done = np.broadcast_to(bare.weights, shape), 0
        weights = trainable(start)
        seen = np.ones(len(weights), np.float32)
        for _, hashes, starts in _chunks(batches):
            rows, kinds = contexts(hashes, starts, shape[0].bit_length() - 1), bare.kinds(hashes)
            for at in range(0, len(hashes), STEP_TOKENS):
                descend(weights, seen, rows[:, at : at + STEP_TOKENS], kinds[at : at + STEP_TOKENS])
            done += len(hashes)
        if done:
            for at in range(0, len(weights), share):
                change = weights[at : at + share] - start[at : at + share]
                yield pd.DataFrame({"at": [at], "tokens": [done], "change": [change.astype(np.float16).tobytes()]})

    def mean(part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.float16) * np.float64(n) for x, n in zip(part["change"], part["tokens"]))
        return pd.DataFrame({"at": part["at"].iloc[:1], "change": [(total / part["tokens"].sum()).astype(np.float32).tobytes()]})

    # Few large tasks, so that what they send stays in proportion to the texts however many files hold these.
    tasks = math.ceil(model.tokens / ROUNDS / TOKENS_PER_SENT_ROW / shape[0])
    learned = texts.coalesce(max(1, tasks)).mapInPandas(learn, "at int, tokens long, change binary")
    weights = model.weights.astype(np.float32)
    for row in learned.groupBy("at").applyInPandas(mean, "at int, change binary").collect():
        part = np.frombuffer(row["change"], np.float32).reshape(-1, CLASSES)
        weights[row["at"] : row["at"] + len(part)] += part
    return weights.astype(np.float16)


def score_texts(docs: DataFrame, learns: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the rows where ``learns`` holds and score all rows.

    Returns per row ``doc_id``, ``learned`` (whether the row was trained on),
    ``n_tokens``, ``n_known`` (tokens that occur in the training texts),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word
    frequencies) and ``score`` (under the model). A missing text is empty: it
    consists of its end. Without training texts every token is new.
    """
    chosen = F.coalesce(learns, F.lit(False))
    rows = docs.select(F.col(doc_id).alias("doc_id"), chosen.alias("learned"), F.col(text).alias("text"))
    training = rows.where("learned")
    model, rare = _untrained(saved(count_words(training)))
    for k in range(ROUNDS):
        model.weights = train_round(training.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == k).select("text"), model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes, weights = np.log10(model.class_sizes), model.weights.astype(np.float32)
        for part, hashes, starts in _chunks(batches):
            kinds, counts, rows = model.kinds(hashes), model.frequencies(hashes), model.contexts(hashes, starts)
            steps = (slice(at, at + STEP_TOKENS) for at in range(0, len(kinds), STEP_TOKENS))
            gained = np.concatenate([class_log_probs(weights, rows[:, x], kinds[x]) for x in steps]) - sizes[kinds]
            ends = np.append(starts[1:], len(hashes))
            yield pd.DataFrame({
                "doc_id": part["doc_id"].to_numpy(), "learned": part["learned"].to_numpy(), "n_tokens": ends - starts,
                "known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                "frequency": np.add.reduceat(np.log10(np.maximum(counts, 0) + 1.0), starts),
                "context": np.add.reduceat(gained.astype(np.float64), starts),
                "rare": [hashes[a:b][counts[a:b] < 0] for a, b in zip(starts, ends)],
            })

    kind = dict(rows.dtypes)["doc_id"]
    scored = saved(rows.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        score, "doc_id string, learned boolean, n_tokens long, known long, frequency double, context double, rare array<long>",
    ).withColumn("row", F.monotonically_increasing_id()))
    looked_up = scored.select("row", F.explode("rare").alias("hash")).join(rare, "hash").groupBy("row").agg(
        F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_frequency"))
    frequency = F.col("frequency") + F.coalesce("more_frequency", F.lit(0.0))
    return scored.join(looked_up, "row", "left").select(
        F.col("doc_id").cast(kind).alias("doc_id"), "learned", "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (frequency - F.col("n_tokens") * math.log10(model.tokens + model.types + 1)).alias("base_score"),
        (frequency + F.col("context")).alias("score"))
