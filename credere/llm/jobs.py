"""Jobs that prepare training data: each reads the tables under ``root`` and runs one operator."""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credere.llm import (
    byte_pairs,
    language_model,
    line_dedup,
    main_text,
    mixing,
    near_dedup,
    packing,
    quality,
    token_alignment,
    token_files,
    toxicity,
    vector_search,
    whitening,
)
from credere.llm.common import crc_bucket, read
from credere.sources.tables import checkpoint_dir


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Signals, probability of high quality and verdict for every document."""
    judged = quality.with_quality(read(spark, root, "documents").select("doc_id", "text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"]
    return judged.select("doc_id", *[F.col("quality")[x].alias(x) for x in names])


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that occur, alike, earlier in the corpus."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates of every document, and its text's links to other texts."""
    docs = read(spark, root, "documents")
    return near_dedup.near_duplicate_classes(docs).select("doc_id", "class_id", "links")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The training stream: which document comes in which block, with sources at their target weights."""
    mixed = mixing.mix_sources(read(spark, root, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "mix.*")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of bounded length, one row for each piece of a document; near-duplicates never share one."""
    docs = near_dedup.with_classes(read(spark, root, "documents").select("doc_id", "source", "text"))
    return packing.pack_documents(docs, cluster="class_key")


def token_file_index(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to a new folder in the shared checkpoint folder, and index it."""
    path = f"{checkpoint_dir(spark)}/token-ids-{uuid4().hex[:12]}"
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_token_files(read(spark, root, "documents"), path, tokenizer)
    return token_files.read_documents(spark, path)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    vectors = read(spark, root, "embeddings")
    return vector_search.top_inner_products(vectors, F.col("vec_id") % 20 == 0)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees the labels of a fifth of the ids."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    held_out = crc_bucket("doc_id", 5) == 0
    weights = toxicity.fit_toxicity(docs, labels, ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a model that a seventh of the ids are held out from."""
    held_out = crc_bucket("doc_id", 7) == 2
    scored = language_model.score_texts(read(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), *scored.columns[2:])


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page."""
    found = main_text.with_main_text(read(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def byte_pair_round_trip(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode its ids again, and return digests of both."""
    definition = _tokenizer_file("byte_bpe_50k.json", tokenizer_dir).decode()
    encoded = read(spark, root, "documents").select("doc_id", byte_pairs.encode_texts(F.col("text"), definition).alias("ids"))
    decoded = encoded.select("doc_id", "ids", byte_pairs.decode_ids(F.col("ids"), definition).alias("decoded"))
    written = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(written, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the 16 strongest principal components, each scaled to unit variance."""
    vectors = whitening.whole_vectors(read(spark, root, "embeddings").select("vec_id", "embedding"))
    distinct = whitening.distinct_vectors(vectors)
    fitted = whitening.fit(distinct, components=16)
    error = whitening.identity_error(distinct, fitted)
    whitened = vectors.select("vec_id", whitening.whiten(F.col("whole"), fitted).alias("w"))
    return whitened.select("vec_id", "w.deviation", F.posexplode("w.values").alias("position", "whitened")).select(
        "vec_id", (F.col("position") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(F.lit(fitted.explained).cast("array<double>"), F.col("position") + 1).alias("explained"),
        F.lit(error).alias("identity_error"))


def token_alignments(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how usual its links are."""
    definition = _tokenizer_file("byte_bpe_50k.json", tokenizer_dir).decode()
    model = _tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    found = token_alignment.align_tokens(read(spark, root, "documents").select("doc_id", "text"), definition, model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = found.select("doc_id", "alignment.*").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times")
    return token_alignment.with_link_counts(aligned)
