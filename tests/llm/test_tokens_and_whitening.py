"""Byte pairs, token alignment and whitening against plain versions of themselves."""

import hashlib
import json
import os
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from credere.llm import byte_pairs, jobs, token_alignment, whitening
from credere.llm.words import parts_of

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

# Made up to hold what splits words, bytes and white space in unusual ways.
TEXTS = [
    None, "", " ", "  ", "a", "a ", " a", "plain words, and it's 1234567 numbers", "tab\t and\n  lines \n\n end  ",
    "naïve café 日本語 🙂🙂‍🔥 Ελλάδα", "a" * 3000, "ab" * 500 + " " * 77 + "x", "=" * 99 + "\r\n" + "-" * 40,
    "a ▁ b", "end<|endoftext|> of <|endoftext|>text", "<s> not special </s>", " x y \u0085z \x1c q", "́ é",
    "plain words, and it's 1234567 numbers", "word " * 5000,
]


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i // 2, t, "kept") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "id long, text string, row string").repartition(3)


@pytest.fixture(scope="module")
def definition():
    with open(BPE, encoding="utf-8") as file:
        return file.read()


def test_parts_put_together_are_the_text():
    for text in filter(None, TEXTS):
        assert " ".join(parts_of(text)) == text


def test_byte_pairs_equal_the_tokenizer_on_odd_texts(spark, texts, definition):
    plain = Tokenizer.from_file(BPE)
    encoded = texts.select("text", byte_pairs.encode_texts(F.col("text"), definition).alias("ids"))
    found = encoded.select("text", "ids", byte_pairs.decode_ids(F.col("ids"), definition).alias("back")).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        expected = plain.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.back == plain.decode(expected, skip_special_tokens=False) == (row.text or "")


def test_byte_pairs_encode_every_token_of_the_vocabulary_as_itself(definition):
    pairs, stated = byte_pairs.BytePairs(definition), json.loads(definition)["model"]
    for token in map("".join, stated["merges"]):
        assert [pairs.ids[t] for t in pairs.encode_piece(token)] == [stated["vocab"][token]]


def test_backtracking_follows_the_merge_order():
    # "abc" begins with the token "ab", but merging makes "bc" first, so the longest match must be given up.
    vocabulary = {t: i for i, t in enumerate([*byte_pairs.byte_alphabet(), "bc", "ab", "bcd", "abx"])}
    made_up = {"model": {"vocab": vocabulary, "merges": [["b", "c"], ["a", "b"], ["bc", "d"], ["ab", "x"]]}}
    pairs = byte_pairs.BytePairs(json.dumps(made_up))
    assert [pairs.decode(np.array([i])) for i in pairs.encode("abcd")] == ["a", "bcd"]
    assert [pairs.decode(np.array([i])) for i in pairs.encode("ababx")] == ["ab", "abx"]
    assert pairs.decode(np.array([-1, ord("a"), 10**6])) == "a"


def plain_alignment(text, a, b):
    """Groups of the whole text at once, from the tokens' bytes alone."""
    if not text:
        return []
    to_byte = {c: i for i, c in enumerate(byte_pairs.byte_alphabet())}
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    spelled = (
        [bytes(to_byte[c] for c in a.id_to_token(i)) for i in ids[0]],
        [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]],
    )
    if any(b"".join(x) != (" " + text).encode() for x in spelled):
        return []
    ends = [np.cumsum([len(x) for x in side]).tolist() for side in spelled]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    return [
        tuple([i for i, end in zip(side, at) if low < end <= high] for side, at in zip(ids, ends))
        for low, high in zip([0, *cuts], cuts)
    ]


@pytest.mark.parametrize("max_broadcast", [2, 1000])
def test_alignment_equals_a_plain_one(spark, texts, definition, max_broadcast):
    a, b = Tokenizer.from_file(BPE), SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    with open(PIECES, "rb") as file:
        model = file.read()
    groups = [plain_alignment(t, a, b) for t in TEXTS]
    links = [Counter(pair for g in text for pair in product(*g)) for text in groups]
    counts = Counter(pair for text in links for pair in text)
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(n, best.get(x, 0))
    expected = Counter(
        (
            i // 2, sum(len(g[0]) for g in text), sum(len(g[1]) for g in text), len(text), sum(links[i].values()),
            ";".join("|".join(",".join(map(str, side)) for side in g) for g in text),
            sum(n for p, n in links[i].items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in links[i].items()), "kept",
        )
        for i, text in enumerate(groups)
    )
    aligned = token_alignment.align_tokens(texts, definition, model).select("id", "row", "alignment.*")
    found = token_alignment.with_link_counts(aligned, max_broadcast=max_broadcast).select(
        "id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum", "row")
    assert Counter(map(tuple, found.collect())) == expected
    assert sum(bool(g) for g in groups) > 10
    assert token_alignment.with_link_counts(aligned.limit(0)).count() == 0


def vectors_of(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, whole string").repartition(3)


def test_whitening_equals_a_plain_one(spark):
    draws = np.random.default_rng(5)
    made = (draws.normal(size=(300, 6)) @ draws.normal(size=(6, 6))).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(made)] + [(3, made[3].tolist(), "x"), (None, made[4].tolist(), None)]
    odd = [(900, None, "x"), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (902, [float("nan")] * 6, "x"), (903, [float("inf")] * 6, "x"),
           (904, [1.0], "x"), (905, [], "x")]
    vectors = whitening.whole_vectors(vectors_of(spark, rows + odd))
    assert vectors.columns == ["vec_id", "embedding", "whole", "whole_"]
    distinct = whitening.distinct_vectors(vectors, "whole_")
    fitted = whitening.fit(distinct, components=4)

    whole = np.floor(64 * made.astype(float)).astype(int) + 1_000_000
    fit_list = np.unique(whole, axis=0)
    n, sums = len(fit_list), fit_list.sum(axis=0)
    away = fit_list - sums / n
    values, directions = np.linalg.eigh(away.T @ away / n)
    assert (fitted.n, fitted.sums) == (n, sums.tolist())
    assert np.allclose(fitted.explained, values[::-1][:4] / values.sum(), rtol=1e-9)

    found = vectors.select("vec_id", whitening.whiten(F.col("whole_"), fitted).alias("w")).select("vec_id", "w.*").collect()
    assert len(found) == len(rows)
    for row in found:
        x = whole[4 if row.vec_id is None else row.vec_id]
        expected = (x - sums / n) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.allclose(np.abs(row["values"]), np.abs(expected), atol=1e-7)
        assert row.deviation == int(((n * x - sums) ** 2).sum())
    assert whitening.identity_error(distinct, fitted) < 1e-9


def test_shared_bits_give_exact_products_of_any_width():
    draws = np.random.default_rng(6)
    for top in (1, 2, 1000, 2**40):
        rows = draws.integers(0, top, (130, 5))
        exact = rows.astype(object)
        assert (whitening.cross_products(rows) == exact.T @ exact).all()


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], "x")], [(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")]])
def test_vectors_that_do_not_vary_have_no_components(spark, rows):
    vectors = whitening.whole_vectors(vectors_of(spark, rows))
    distinct = whitening.distinct_vectors(vectors, "whole_")
    fitted = whitening.fit(distinct)
    assert fitted.directions.shape[1] == 0 and whitening.identity_error(distinct, fitted) == 0
    found = vectors.select(whitening.whiten(F.col("whole_"), fitted).alias("w")).select("w.*").collect()
    assert [(r.deviation, r["values"]) for r in found] == [(0, [])] * len(rows)


def test_jobs_return_digests_of_whole_texts(spark, sf0001):
    plain = Tokenizer.from_file(BPE)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    rows = jobs.byte_pair_round_trip(spark, sf0001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = plain.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()
    vectors = jobs.whitened_vectors(spark, sf0001)
    assert vectors.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert vectors.agg(F.max("component"), F.max("identity_error") < 1e-4).first() == (16, True)
    aligned = jobs.token_alignments(spark, sf0001)
    assert aligned.count() == len(texts)
    assert aligned.where((F.col("n_a") == 0) != (F.col("groups_sha256") == "")).count() == 0
