"""Text operators on small tables, with odd rows. All texts, pages and labels are made up for the tests."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from credere.llm import (
    jobs, language_model, line_dedup, main_text, mixing, near_dedup, packing, quality, token_files, toxicity, vector_search,
)

DOCS = "doc_id long, text string, source string, quality string, mix string, document string"


def prose(seed: int, words: int = 120) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(words)]


@pytest.fixture(scope="module")
def docs(spark):
    """Clean texts, a near copy, equal copies, repeated rows, nulls, and columns named like results."""
    texts = [" ".join(prose(i)).capitalize() + ". End, here." for i in range(12)]
    near = texts[0].split()
    near[60] = "changed"
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(texts)]
    rows += [(20, " ".join(near), "s0"), (21, texts[1], "s1"), (21, texts[1], "s1"), (22, None, None), (23, "", "s2")]
    rows += [(None, "lost " * 40, "s1"), (24, "\n".join(["Same line of five words."] * 9), "s0"), (None, None, None)]
    return spark.createDataFrame([(*r, "own", "own", "own") for r in rows], DOCS)


def test_quality_keeps_prose_and_rejects_junk(spark):
    clean = [" ".join(prose(i)).capitalize() + ", and so on. End." for i in range(60)]
    shouting = [" ".join(w.upper() + "!!" for w in prose(i)) for i in range(100, 105)]
    symbols = [" ".join(w + "###" for w in prose(i)) for i in range(200, 205)]
    odd = [None, "", "short text", " ".join(w for w in prose(300, 10) for _ in range(12))]
    rows = [(i, t) for i, t in enumerate(clean + shouting + symbols + odd)]
    judged = quality.with_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in judged if r.quality.kept} == set(range(60))


def test_quality_signals_match_their_definitions():
    text = "a b c d e f g h x a b c d e f g h\n\n \nq #$\nq #$"
    s = dict(zip([x.split()[0] for x in quality.SIGNALS.split(", ")], quality.signals_of(text)))
    assert (s["n_words"], s["word_chars"], s["n_symbols"], s["n_dup_lines"], s["n_repeat_words"]) == (21, 23, 4, 1, 16)


def test_operators_keep_rows_columns_and_empty_tables(docs):
    for run in (quality.keep_good, line_dedup.drop_repeated_lines, near_dedup.keep_one_of_each, mixing.mix_sources):
        out = run(docs)
        assert out.columns[: len(docs.columns)] == docs.columns
        assert out.where("document != 'own'").isEmpty()
        assert run(docs.limit(0)).isEmpty()
    assert line_dedup.drop_repeated_lines(docs).count() == docs.count()


def _edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_line_dedup_equals_comparing_all_pairs(spark):
    draw, lines = random.Random(5), []
    for _ in range(80):
        words = prose(draw.randrange(9), 17)[: draw.choice([8, 9, 16, 17])]
        for _ in range(draw.randrange(3)):
            at = draw.randrange(len(words))
            words[at : at + draw.randrange(2)] = draw.choice([[], ["new"]])
        lines.append(" ".join(words))
    expected = []
    for i, line in enumerate(lines):
        words = line.split()
        alike = (x == line or min(len(words), len(x.split())) >= 8 and _edits(words, x.split()) <= 1 for x in lines[:i])
        if not any(alike):
            expected.append(line)
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert [r.text for r in out.orderBy("doc_id").collect() if r.text] == expected


def test_lines_that_differ_in_white_space_are_equal(spark):
    texts = ["one two three four five", "One two  three four five", "one two three four five\r", "\tone two\tthree four five ", "one two three four six"]
    rows = [(i, x) for i, x in enumerate(texts)]
    out = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in out] == [texts[0], "", "", "", texts[4]]


def test_every_line_takes_part_without_word_limits(spark):
    texts = ["yes", "no", "yes", "a b", "a c b", "a b c d", "a b x d", "q r s t", "", "", "q r s t u v"]
    out = line_dedup.drop_repeated_lines(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), min_words=1, min_words_near=1).orderBy("doc_id").collect()
    expected = []
    for i, text in enumerate(texts):
        alike = any(x and text and _edits(text.split(), x.split()) <= 1 for x in texts[:i])
        expected.append("" if alike else text)
    assert [r.text for r in out] == expected


def test_similar_texts_are_found_among_forms_copies_and_repetition(spark):
    """Against comparing all pairs; groups of copies, of form pages filled at random, and of texts that repeat a line."""
    draw, texts = random.Random(3), []
    for group in range(6):
        base = prose(400 + group, 200)
        for _ in range(25):
            copy = list(base)
            for _ in range(draw.randrange(6)):
                copy[draw.randrange(len(copy))] = f"edit{draw.randrange(1000)}"
            texts.append(" ".join(copy))
    form = prose(500, 150)
    texts += [" ".join(w if i % 16 else f"field{draw.randrange(3)}" for i, w in enumerate(form)) for _ in range(150)]
    texts += [" ".join(prose(600 + k, 150)) + "\n" + "\n".join([" ".join(prose(700 + k, 10))] * n) for k in range(10) for n in (5, 50)]
    sets = [set(near_dedup.shingles(x, near_dedup._WordHashes())[0].tolist()) for x in texts]
    similar = [(i, j) for i in range(len(texts)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    found = near_dedup.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert len(similar) > 1000
    assert sum(classes[i] == classes[j] for i, j in similar) >= 0.97 * len(similar)
    assert all(classes[len(texts) - 20 + 2 * k] == classes[len(texts) - 19 + 2 * k] for k in range(10))
    alone = set(range(len(texts))).difference(*similar)
    assert all(classes[i] == i and Counter(classes.values())[i] == 1 for i in alone)


def test_near_duplicates_and_their_representative(docs):
    found = near_dedup.near_duplicate_classes(docs).collect()
    classes = {r.doc_id: r.class_id for r in found if r.doc_id is not None}
    assert len(found) == docs.count()
    assert classes[20] == 0 and classes[21] == 1 and classes[23] == 22
    assert all(classes[i] == i for i in range(12))
    kept = near_dedup.keep_one_of_each(docs)
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*range(12), 22, 24, None])


def test_near_duplicates_far_from_the_first_centre_are_linked(spark):
    # Made-up shingle sets: groups of two, each 0.9 alike, and a centre that no group is close to.
    sets = {"centre": range(100)} | {f"{g}{i}": [*range(50), *range(1000 * g + i, 1000 * g + i + 50)] for g in range(1, 8) for i in (0, 5)}
    rows = spark.createDataFrame([(n, list(s)) for n, s in sets.items()], "node string, shingles array<long>")
    centres = spark.createDataFrame([(1, "centre")], "band long, b string")
    none = spark.createDataFrame([], "a string, b string")
    # The two of a group agree in nine of ten registers; in every second one all texts do.
    dealt = {n: [0 if n == "centre" else -i if k % 10 == 3 else k % 2 * int(n[0]) for k in range(near_dedup.BANDS)] for i, n in enumerate(sets)}
    registers = spark.createDataFrame(list(dealt.items()), "node string, registers array<long>")
    found = near_dedup._links_to_new_centres(
        rows.select(F.lit(1).cast("long").alias("band"), "node"), centres, none, rows, registers)
    assert {tuple(r) for r in found.collect()} == {(f"{g}0", f"{g}5") for g in range(1, 8)}


def test_similar_texts_linked_to_different_centres_share_a_class(spark, monkeypatch):
    # Made-up shingle sets: neighbours in the row are 0.9 alike, and only every fifth is linked to a centre so far.
    sets = {bytes([n]): list(range(5 * n, 5 * n + 95)) for n in range(40)}
    rows = spark.createDataFrame(list(sets.items()), "node binary, shingles array<long>")
    shared = rows.select(F.lit(1).cast("long").alias("band"), "node")
    centres = spark.createDataFrame([(1, bytes([39]))], "band long, b binary")
    classes = spark.createDataFrame([(bytes([n]), bytes([n % 5])) for n in range(0, 39) if n % 5 < 2], "node binary, component binary")
    named = {r.node: r.component for r in classes.collect()}
    alike = {(a, b) for a in sets for b in sets if a < b < bytes([39]) and named.get(a, a) != named.get(b, b)
             and len({*sets[a]} & {*sets[b]}) >= 0.8 * len({*sets[a]} | {*sets[b]})}
    for block in (1000, 7):
        monkeypatch.setattr(near_dedup, "BLOCK", block)
        found = near_dedup._links_between_classes(shared, centres, classes, rows).collect()
        assert len(alike) > 60 and {(bytes(r.a), bytes(r.b)) for r in found} == alike


def test_every_similar_pair_of_form_pages_shares_a_class(spark):
    draw, form = random.Random(8), prose(800, 150)
    texts = [" ".join(w if i % 16 else f"field{draw.randrange(3)}" for i, w in enumerate(form)) for _ in range(400)]
    sets = [set(near_dedup.shingles(x, near_dedup._WordHashes())[0].tolist()) for x in texts]
    found = near_dedup.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    classes = {r.doc_id: r.class_id for r in found}
    similar = [(i, j) for i in range(len(texts)) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    assert len(similar) > 100 and [(i, j) for i, j in similar if classes[i] != classes[j]] == []


def test_texts_of_equal_shingles_share_a_class_however_often_these_repeat(spark):
    parts = [(prose(810 + k, 60), prose(830 + k, 60)) for k in range(6)]
    texts = [" ".join(x) for a, b in parts for x in (a * 400 + b, a + b * 400)]
    found = near_dedup.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(len(texts))}


def test_first_shingles_lead_to_all_similar_texts(spark):
    draw, texts = random.Random(11), ["one", "one two three four five six", "one two three four five six seven"]
    for group in range(8):
        base = prose(850 + group, 40 + 20 * group)
        texts += [" ".join(w if draw.random() > 0.02 else f"edit{draw.randrange(100)}" for w in base) for _ in range(20)]
    texts = list(dict.fromkeys(texts))
    keys = [near_dedup.shingles(x, near_dedup._WordHashes())[0] for x in texts]
    frequent = np.unique(np.concatenate(keys[3:60]))[::2]
    members = spark.createDataFrame(
        [(bytes([i]), i, len(k), near_dedup._packed(near_dedup.first_shingles(k, frequent)).tobytes()) for i, k in enumerate(keys)],
        "node binary, number long, size int, first binary")
    rows = spark.createDataFrame([(bytes([i]), x) for i, x in enumerate(texts)], "node binary, text string")
    none = spark.createDataFrame([], "node binary, component binary")
    found = {(r.a[0], r.b[0]) for r in near_dedup._links_without_bucket(members, none, rows).collect()}
    sets = [set(k.tolist()) for k in keys]
    similar = {(i, j) for j in range(len(sets)) for i in range(j) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
    assert len(similar) > 100 and found == similar


def test_texts_with_a_common_part_are_told_apart_without_their_sets(spark, monkeypatch):
    common = prose(870, 60)
    texts = [" ".join(common + prose(871 + i, 140)) for i in range(4)]
    compared, verified = [], near_dedup._verified
    monkeypatch.setattr(near_dedup, "_verified", lambda pairs, sets: compared.append(pairs.count()) or verified(pairs, sets))
    found = near_dedup.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i for i in range(4)} and sum(compared) == 0


def test_prob_minhash_estimates_weighted_similarity():
    a, b = {1: 3.0, 2: 1.0, 3: 2.0}, {1: 3.0, 2: 2.0, 4: 1.0}
    exact = sum(1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in a | b) for i in a.keys() & b)
    sets = [(d, k, w) for d, s in enumerate((a, b)) for k, w in s.items()]
    d, k, w = (np.array(x) for x in zip(*sets))
    one, two = near_dedup.prob_minhash(d, k.astype(np.uint64), w, 2, 20_000)
    assert abs((one == two).mean() - exact) < 0.02


def test_mix_reaches_its_targets(spark):
    rows = [(i, "big" if i % 10 < 8 else f"small{i % 10}", "w " * 10) for i in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), max_repeats=3.0, block_tokens=5000)
    shares = {r.source: r for r in mixed.groupBy("source").agg(
        F.sum("mix.n_tokens").alias("n"), F.first("mix.weight").alias("w"), F.max("mix.repeats").alias("r")).collect()}
    total = sum(r.n for r in shares.values())
    assert all(abs(r.n / total - r.w) < 0.01 for r in shares.values())
    assert max(r.r for r in shares.values()) <= 3.0 + 1e-6 and mixed.select("doc_id").distinct().count() == 3000
    blocks = mixed.groupBy("mix.block").agg((F.count_if(F.col("source") == "big") / F.count("*")).alias("big")).collect()
    assert all(abs(r.big - shares["big"].w) < 0.12 for r in blocks)


def test_packing_keeps_every_text_and_its_constraints(docs, spark):
    long = spark.createDataFrame([(90, " x\n".join(prose(1, 700)) + " ", "s9", "", "", "")], DOCS)
    placed = packing.pack_documents(docs.union(long), capacity=200).collect()
    texts: dict = {}
    for r in sorted(placed, key=lambda r: r.piece):
        if r.doc_id not in (None, 21):
            texts[r.doc_id] = texts.get(r.doc_id, "") + r.text
    expected = {r.doc_id: r.text or "" for r in docs.union(long).collect() if r.doc_id not in (None, 21)}
    assert texts == expected
    size, source = Counter(), Counter()
    for r in placed:
        size[r.sequence_id] += r.n_tokens
        source[r.sequence_id, r.source] += 1
    assert max(size.values()) <= 200 and max(source.values()) <= packing.PER_SOURCE
    copies = [r.sequence_id for r in placed if r.doc_id in (1, 21)]
    assert len(set(copies)) == 3


def test_token_files_round_trip(docs, spark, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = ["a  b", "a   b \n c", "\n", "  ", "don't <|endoftext|> stop", "x　 y é"]
    more = spark.createDataFrame([(100 + i, t, "", "", "", "") for i, t in enumerate(odd)], DOCS)
    both = docs.union(more).where("doc_id is not null and doc_id != 21")
    token_files.write_token_files(both, str(tmp_path / "ids"), file)
    found = {r.doc_id: r for r in token_files.read_documents(spark, str(tmp_path / "ids")).collect()}
    tokenizer, start = Tokenizer.from_file(file), 0
    for r in sorted(both.collect(), key=lambda r: r.doc_id):
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(found[r.doc_id]) == (r.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_boundaries_decode_and_select():
    for n in (1, 2, 256, 257, 3000):
        ends = np.cumsum(np.random.default_rng(n).integers(0 if n > 2 else 1, 900, n))
        b = token_files.Boundaries.of(ends)
        assert (b.all() == ends).all() and [b.select(i) for i in range(0, n, 13)] == ends[::13].tolist()


def test_vector_search_equals_scoring_all(spark):
    x = np.random.default_rng(0).normal(size=(300, 8)).astype(float)
    x[50:90] = x[7]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(400, None), (401, [float("nan")] * 8), (402, [1.0] * 7 + [None]), (403, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.top_inner_products(table, F.col("vec_id") % 20 == 0, k=5).collect()
    whole = np.floor(64 * x)
    expected = set()
    for q in range(0, 300, 20):
        best = sorted((i for i in range(300) if i != q), key=lambda i: (-whole[i] @ whole[q], i))[:5]
        expected |= {(q, rank, i, int(whole[i] @ whole[q])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected
    assert vector_search.top_inner_products(table.limit(0), F.lit(True)).isEmpty()


def test_toxicity_learns_the_marked_words(spark):
    rows = [(i, " ".join(prose(i, 40) + (["vile", "rotten"] if i % 4 == 0 else []))) for i in range(800)]
    table = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)] + [(900, None)], "doc_id long, toxic int")
    weights = toxicity.fit_toxicity(table, labels, F.col("doc_id") < 600)
    scored = table.select("doc_id", toxicity.toxicity(F.col("text"), weights).alias("p")).collect()
    held_out = [r for r in scored if 600 <= r.doc_id < 800]
    assert sum((r.p >= 0.5) == (r.doc_id % 4 == 0) for r in held_out) >= 190
    assert all(r.p < 0.5 for r in scored if r.doc_id >= 900)
    assert toxicity.fit_toxicity(table, labels.limit(0), F.lit(True)) == {1 << toxicity.BITS: 0.0}


def test_language_model_beats_word_frequencies(spark):
    draw, rows = random.Random(3), []
    for i in range(300):  # two made-up languages that never mix in a text
        letters = "abcde" if i % 2 else "vwxyz"
        rows.append((i, " ".join("".join(draw.choices(letters, k=2)) for _ in range(80))))
    rows += [(300, None), (301, ""), (301, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_model.score_texts(table, F.col("doc_id") % 5 != 0).collect()
    counts = Counter(w for i, t in rows if i % 5 for w in [*(t or "").split(), None])
    total, types = sum(counts.values()), len(counts)
    texts = dict(rows)
    assert len(found) == len(rows)
    for r in found:
        words = [*(texts[r.doc_id] or "").split(), None]
        base = sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in words)
        assert abs(r.base_score - base) < 1e-6 and (r.n_tokens, r.train_tokens) == (len(words), total)
    held_out = [r for r in found if r.doc_id % 5 == 0 and r.n_tokens > 1]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert language_model.score_texts(table.limit(0), F.lit(True)).isEmpty()


def test_language_model_scores_stay_finite_beside_a_long_repeated_word(spark):
    rows = [(0, "word " * 100_000), *((i, " ".join(prose(i))) for i in range(1, 20))]  # made-up texts
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = language_model.score_texts(table, F.lit(True)).collect()
    assert len(found) == 20 and all(math.isfinite(r.score) for r in found)


def test_language_model_learns_from_the_third_word_back(spark):
    draw = random.Random(5)  # made-up texts in which only the word three places back tells the next
    rows = [(i, " ".join(draw.choices("abcdefgh", k=3) * 20)) for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = language_model.score_texts(table, F.col("doc_id") % 5 != 0).where("not learned").collect()
    assert sum(r.score for r in found) / sum(r.n_tokens for r in found) > -0.5


def test_untrained_weights_are_stored_row_by_row():
    rows = language_model.trainable(np.broadcast_to(np.zeros((1, 64), np.float16), (1000, 64)))
    assert rows.strides == (256, 4) and rows.flags.writeable


def test_language_model_table_follows_the_corpus_up_to_a_bound():
    small, medium, large, largest = (language_model.feature_bits(n) for n in (0, 10**7, 10**8, 10**12))
    assert small < medium < large == largest
    hashes, starts = language_model.tokens_of([" ".join(prose(1, 5000))])
    assert language_model.contexts(hashes, starts, largest).max() >= 2**17


def test_language_model_tokens_are_the_words_and_an_end():
    texts = ["The cat\tthe  CAT", None, "", " \n", "\u00c9t\u00e9 \u00e9t\u00e9 a\u00a0b", "the", "x" * 5000 + " " + "x" * 4999, "ab ba a b"]
    tokens, starts = language_model.tokens_of(texts)
    words = [w for t in texts for w in [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]]
    assert len(tokens) == len(words) and len({*zip(words, tokens.tolist())}) == len({*words}) == len({*tokens.tolist()})
    assert [words[i - 1] for i in starts[1:]] == [None] * 7 and starts[0] == 0
    assert [len(x) for x in language_model.tokens_of([])] == [0, 0]


def test_main_text_drops_what_surrounds_the_article(spark):
    def page(body: str) -> str:
        return f"<html><head><title>T</title></head><body><p>Our shop is open</p>{body}<div>Call us now</div></body></html>"

    made = [
        (1, "http://h/a/1", page("<p>First &amp;\n own <b>text</b></p><p>More of it</p>")),
        (2, "http://h/a/2", page("<p>Second text</p><p>And more</p>")),
        (3, "http://h/b", "<nav>Menu</nav><article><h1>Title</h1><p>Our shop is open</p><div class='reader comments'>No!</div></article><footer>F</footer>"),
        (4, None, None), (5, "http://[", ""), (6, "http://x/1", "<script>var t='<p>';</script>Plain<br>text"),
    ]
    table = spark.createDataFrame(made, "page_id long, url string, html string")
    found = {r.page_id: r.main_text for r in main_text.with_main_text(table).collect()}
    assert found == {1: "First & own text\nMore of it", 2: "Second text\nAnd more", 3: "Title\nOur shop is open", 4: "", 5: "", 6: "Plain text"}
    assert main_text.with_main_text(table.limit(0)).isEmpty()


def test_names_of_surroundings_are_whole_names():
    def text(attributes: str) -> list[bool]:
        return [around for _, _, around in main_text.blocks_of(f"<article><div {attributes}>Words</div></article>")]

    for kept in ('class="article-header"', 'class="share-price"', 'data-id="ad-7"', 'title="class=ad"', "class", 'class="head lines"'):
        assert text(kept) == [False], kept
    for gone in ('class="ad"', "class=ad-7", "id='site-header'", 'class="wide cookie-banner"', 'ROLE="navigation"', 'hidden class="reader comments"'):
        assert text(gone) == [True], gone


def test_common_lines_are_a_longest_common_subsequence():
    draw = random.Random(3)
    for _ in range(300):
        a, b = ([draw.choice("abcd") for _ in range(draw.randint(0, 12))] for _ in range(2))
        longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
        found = main_text.common_lines(a, b)
        rest = iter(b)
        assert len(found) == longest[-1][-1] and found == sorted(set(found)) and all(a[i] in rest for i in found)


def test_short_articles_lose_a_long_template_and_copies_nothing():
    template = [f"menu {i}" for i in range(40)]

    def own(lines: list[list[str]]) -> list[list[str]]:
        pages = [template[:20] + x + template[20:] for x in lines]
        shared = main_text.template_lines(pages, [f"/{i}" for i in range(len(pages))])
        return [[x for i, x in enumerate(page) if i not in set(s)] for page, s in zip(pages, shared)]

    siblings = [["a", "b"], ["c", "d"]]
    assert own(siblings) == siblings
    near_copies = [["a", "b", "c"], ["a", "b", "x"], ["a", "b", "c"], ["k", "l"], ["m"], ["n", "o"]]
    assert own(near_copies) == near_copies
    assert own([["a"]] * 3) == [template[:20] + ["a"] + template[20:]] * 3


def test_near_copies_never_share_a_sequence(spark, tmp_path):
    rows = []
    for i in range(30):
        words = prose(i, 60)
        rows.append((3 * i, "s", " ".join(words)))
        rows.append((3 * i + 1, "t", " ".join([*words, "more"])))
        rows.append((3 * i + 2, "u", " ".join(["Before", *words])))
    made = spark.createDataFrame([*rows, (None, None, None), (None, "s", None), (200, "s", ""), (0, *rows[0][1:])], "doc_id long, source string, text string")
    made.write.parquet(str(tmp_path / "documents.parquet"))
    placed = jobs.packed_sequences(spark, str(tmp_path)).collect()
    assert len(placed) == made.count()
    held = Counter((r.sequence_id, r.doc_id // 3) for r in placed if r.doc_id is not None)
    assert max(held.values()) == 1
    assert len({r.sequence_id for r in placed}) < 60


def test_vector_search_is_the_same_in_small_blocks(spark, monkeypatch):
    draw = random.Random(5)
    rows = [(i, [draw.uniform(-1, 1) for _ in range(6)]) for i in range(200)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")

    def found() -> list:
        return sorted(map(tuple, vector_search.top_inner_products(vectors, F.col("vec_id") % 4 == 0, k=3).collect()))

    whole = found()
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 20)
    assert found() == whole and len(whole) == 150
