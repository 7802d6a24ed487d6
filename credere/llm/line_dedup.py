"""Corpus-wide removal of repeated and nearly repeated lines.

Two lines are alike when they are equal apart from case and white space, or
when one edit makes their words equal: a word replaced, inserted or deleted. Of lines that
are alike, only the earliest stays; documents are ordered by id, lines by place.

Near lines are found through their deletion neighbourhoods. Every way of leaving
one word out of a line is hashed to a key; lines within one edit share a key, so
an equality join finds them, and the words themselves confirm each find. Each
line of a key is compared with the key's earliest line only, never with all.

Most lines have no near partner. One edit leaves either the beginning or the end of a
line as it is, so only lines that begin or end like another line are expanded into
variants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credere.functions.joins import broadcast_if_small
from credere.llm.common import saved, unused

#: By default shorter lines ("Yes.", "Chapter 2") always stay, as they repeat by nature.
MIN_WORDS = 4
#: By default shorter lines must be equal to count as alike, because one word is much of their content.
MIN_WORDS_NEAR = 8
#: Up to so many 64-bit keys are broadcast; more are joined by shuffle.
MAX_BROADCAST_KEYS = 500_000


def _words(line: Column) -> Column:
    """Words of a line. A split at one plain character needs no pattern matching."""
    for gap in "\t\v\f\r":
        line = F.replace(line, F.lit(gap), F.lit(" "))
    return F.array_remove(F.split(line, " "), "")


def _plain(line: Column) -> Column:
    """A line in lower case, with one space between its words. Few lines need the pattern."""
    odd = F.contains(line, F.lit("  "))
    for gap in "\t\v\f\r":
        odd = odd | F.contains(line, F.lit(gap))
    return F.lower(F.trim(F.when(odd, F.regexp_replace(line, r"[\x20\x09-\x0D]+", " ")).otherwise(line)))


def _end_keys(words: Column) -> Column:
    """Keys of the first and the last words of a line.

    Their number is the largest power of two for which the two parts leave a word
    between them. It is the same for nearly all lengths ``n`` and ``n - 1``; where it
    isn't, the longer line has the keys of the shorter one too.
    """
    n = F.size(words)
    length = F.when(n > 2, F.pow(F.lit(2), F.floor(F.log2((n - 1) / 2)))).otherwise(0).cast("int")

    def ends(k: Column) -> Column:
        return F.array(F.xxhash64(F.lit("first"), F.slice(words, 1, k)), F.xxhash64(F.lit("last"), F.slice(words, n - k + 1, k)))

    return F.when(n - 1 == 2 * length, F.concat(ends(length), ends((length / 2).cast("int")))).otherwise(ends(length))


def _xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x))


def _within_one_edit(a: Column, b: Column) -> Column:
    """True when word list ``a`` turns into ``b`` by at most one replaced or inserted word."""
    differs_at = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False)).cast("int")
    replaced = F.slice(a, differs_at + 1, F.size(a)) == F.slice(b, differs_at + 1, F.size(b))
    inserted = F.slice(a, differs_at, F.size(a)) == F.slice(b, differs_at + 1, F.size(b))
    return (differs_at == 0) | F.when(F.size(a) == F.size(b), replaced).otherwise((F.size(b) == F.size(a) + 1) & inserted)


def _sharing(keyed: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose ``key`` occurs with more than one line ``h``."""
    shared = keyed.groupBy("key").agg(F.min("h").alias("lo"), F.max("h").alias("hi")).where("lo != hi").select("key")
    return keyed.join(broadcast_if_small(saved(shared), MAX_BROADCAST_KEYS), "key", "left_semi")


def _near_repeats(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Keys ``h`` of distinct lines that have an earlier line within one edit."""
    keyed = firsts.where(F.size("ends") > 0).select("h", F.explode("ends").alias("key"))
    partnered = saved(_sharing(keyed).select("h").distinct())
    chosen = lines.join(broadcast_if_small(partnered, MAX_BROADCAST_KEYS), "h")
    candidates = saved(chosen.groupBy("h").agg(F.min("at").alias("at"), F.first("line").alias("line")).select(
        "h", "at", _words(F.col("line")).alias("words")))

    n = F.size("words")
    placed = F.transform("words", lambda w, i: F.xxhash64(w, i))
    loose = F.transform("words", lambda w: F.xxhash64(w))
    hashed = candidates.select("h", n.alias("n"), placed.alias("placed"), loose.alias("loose")).select(
        "*", _xor(F.col("placed")).alias("all_placed"), _xor(F.col("loose")).alias("all_loose"))
    # A replaced word: two lines are equal without the word at the same place. An inserted word: the
    # longer line without one word has the words of the shorter line.
    replaced = F.transform("placed", lambda p, i: F.xxhash64(F.col("n"), i, F.col("all_placed").bitwiseXOR(p)))
    shortened = F.transform("loose", lambda p: F.xxhash64(F.col("n") - 1, F.col("all_loose").bitwiseXOR(p)))
    whole = F.array(F.xxhash64("n", "all_loose"))
    variants = saved(_sharing(hashed.select("h", "n", F.posexplode(F.concat(whole, replaced, shortened)).alias("i", "key"))).select(
        "h", "key", (F.col("i") == 0).alias("whole"), F.col("i").between(1, F.col("n")).alias("placed")))
    dated = variants.where("placed").join(candidates.select("h", "at"), "h")
    earliest = dated.groupBy("key").agg(F.min(F.struct("at", "h"))["h"].alias("a"))
    pairs = variants.where("placed").join(earliest, "key").select("a", F.col("h").alias("b"))
    inserted = variants.where("not placed and not whole").join(variants.where("whole").select("key", F.col("h").alias("a")), "key")
    pairs = pairs.union(inserted.select("a", F.col("h").alias("b"))).where("a != b").distinct()

    side = lambda name: candidates.select(F.col("h").alias(name), F.col("at").alias(f"{name}_at"), F.col("words").alias(f"{name}_words"))
    found = pairs.join(side("a"), "a").join(side("b"), "b").where(_within_one_edit(F.col("a_words"), F.col("b_words")))
    return found.select(F.when(F.col("a_at") < F.col("b_at"), F.col("b")).otherwise(F.col("a")).alias("h")).distinct()


def drop_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, min_words_near: int = MIN_WORDS_NEAR,
) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``removed_lines`` (named anew if taken),
    the places of those lines counted from 0.

    Lines of fewer than ``min_words`` words always stay; those of fewer than
    ``min_words_near`` only count as alike if they are equal. With 1 for both, every
    line takes part in full.

    Every row stays. A text whose lines all occur earlier becomes empty; a missing
    text stays missing. Rows that repeat both id and text are one document and keep
    the same lines. Rows without an id come last in the order.
    """
    removed, mark, key = unused(docs, "removed_lines", "document", "document_key")
    whole = F.struct(F.col(doc_id).isNull().alias("x"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("text"))
    split = docs.select(whole.alias("doc"), F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    lines = split.select(F.struct("doc", "line_no").alias("at"), _plain(F.col("line")).alias("line")).withColumn("h", F.xxhash64("line"))
    ends = F.when(F.size("words") >= max(min_words_near, 1), _end_keys(F.col("words"))).when(F.size("words") >= max(min_words, 1), F.array())
    places = lines.select("at", "h", _words(F.col("line")).alias("words")).select("at", "h", ends.alias("ends"))
    # Short lines go after the grouping: a filter before it would split every line twice.
    firsts = saved(places.groupBy("h").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.first("ends").alias("ends")).where("ends is not null"))

    late = _near_repeats(lines, firsts).withColumn("near", F.lit(True))
    dropped = firsts.select("h", "first", (F.col("first") != F.col("last")).alias("again")).join(late, "h", "left").where(
        "again or near")
    gone = lines.select("at", "h").join(broadcast_if_small(saved(dropped), MAX_BROADCAST_KEYS), "h").where(F.col("near").isNotNull() | (F.col("at") > F.col("first")))
    by_doc = gone.groupBy(F.xxhash64("at.doc").alias(key)).agg(F.sort_array(F.collect_set("at.line_no")).alias(removed))

    marked = docs.withColumn(mark, F.xxhash64(whole)).join(by_doc, F.col(mark) == F.col(key), "left")
    places_gone = F.coalesce(F.col(removed), F.array().cast("array<int>"))
    rest = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(places_gone, i))
    new_text = F.when(F.size(places_gone) > 0, F.array_join(rest, "\n")).otherwise(F.col(text))
    return marked.select(
        *[new_text.alias(c) if c == text else docs[c] for c in docs.columns], places_gone.alias(removed)
    )
