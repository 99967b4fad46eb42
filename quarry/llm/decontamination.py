"""Benchmark items inside documents, by MinHash containment.

An item with n distinct shingles counts as contained when at least a share c of
them is in a document. Such a document lacks at most n - ceil(c n) of them, so
it holds one of any n - ceil(c n) + 1: the item's sketch is that many of its
smallest shingle hashes. Sketches thus grow with the item's size class and need
no bound on the document's, which may be thousands of times longer. Documents
that hold a sketched hash are candidates, and the share is then counted on the
shingles themselves. Everything is DataFrame expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import stage

WORDS = 5
LEAST_SHARE = 0.75


def _words(text: Column) -> Column:
    """Lower-case runs of letters, marks and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")


def _hash(words: Column) -> Column:
    return F.xxhash64(words)


def _text(words: Column) -> Column:
    return F.array_join(words, " ")


def _shingles(size: int | Column, form: Callable[[Column], Column]) -> Column:
    """Distinct runs of ``size`` of the column ``words``, each put in ``form``."""
    last = F.size("words") - size + 1
    runs = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: form(F.slice("words", i, size)))
    return F.array_distinct(F.filter(runs, lambda _: last >= 1))


def contained_items(docs: DataFrame, items: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``doc_id``, ``item_id``, ``shared``, ``item_shingles`` and ``share`` of
    every pair where the document holds at least ``least_share`` of the item.

    ``docs`` holds doc_id and text, ``items`` item_id and text. Shingles are
    five words long; an item with fewer words is one shingle of its own length.
    Null texts and texts without words contain nothing and are in nothing. Rows
    that share an id count as one document or item; other columns are ignored.
    """
    item_words = items.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WORDS))
    sized = stage(item_words.select("item_id", "words", length.alias("length")), "items")
    lengths = [r.length for r in sized.select("length").distinct().collect()]  # five at most

    item_hashes = sized.select("item_id", F.sort_array(_shingles(F.col("length"), _hash)).alias("hashes"))
    n = F.size("hashes")
    sketch_size = n - F.ceil(n * least_share).cast("int") + 1
    sketches = stage(item_hashes.select(F.explode(F.slice("hashes", 1, sketch_size)).alias("hash")).distinct(), "sketches")

    def of_docs(read: DataFrame, form: Callable[[Column], Column], name: str) -> DataFrame:
        words = read.select("doc_id", _words(F.col("text")).alias("words"))
        runs = F.concat(*[_shingles(size, form) for size in lengths]) if lengths else F.array().cast("array<string>")
        return words.select("doc_id", F.explode(runs).alias(name))

    read = docs.select("doc_id", "text")
    if not lengths:
        candidates = read.select("doc_id").limit(0)
    else:
        candidates = stage(of_docs(read, _hash, "hash").join(sketches, "hash").select("doc_id").distinct(), "candidates")

    item_shingles = sized.select("item_id", F.explode(_shingles(F.col("length"), _text)).alias("shingle")).distinct()
    totals = item_shingles.groupBy("item_id").agg(F.count("*").alias("item_shingles"))
    found = of_docs(read.join(candidates, "doc_id", "left_semi"), _text, "shingle").join(item_shingles, "shingle").distinct()
    shared = found.groupBy("doc_id", "item_id").agg(F.count("*").alias("shared"))
    share = F.col("shared") / F.col("item_shingles")
    return shared.join(totals, "item_id").select("doc_id", "item_id", "shared", "item_shingles", share.alias("share")).where(F.col("share") >= least_share)


def without_contaminated(docs: DataFrame, items: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``docs`` without those that contain an item."""
    leaks = stage(contained_items(docs, items, least_share).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
