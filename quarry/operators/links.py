"""Links between wiki pages: targets, redirects and ranks.

Pages are rows (doc_id, title, text), one for each doc_id. Names of pages are
compared in one form: underscores are spaces, outer spaces don't count and the
first letter is upper case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import written

# '[[', the name, then '|' and a label or ']]'.
LINK_PATTERN = r"\[\[([^\[\]|\n]++)(?:\||\]\])"
REDIRECT_PATTERN = r"\A[ \n]*+#(?i:REDIRECT)"
DAMPING = 0.85


def page_name(text: Column) -> Column:
    """The form in which names are compared."""
    name = F.trim(F.translate(text, "_", " "))
    return F.concat(F.upper(F.substring(name, 1, 1)), F.substring(name, 2, 1 << 30))


def linked_names(text: Column) -> Column:
    """Names of all pages that a text links to, in order, without their sections."""
    names = F.transform(F.regexp_extract_all(text, F.lit(LINK_PATTERN), 1), lambda link: page_name(F.substring_index(link, "#", 1)))
    return F.filter(names, lambda name: name != "")


def _named_pages(pages: DataFrame) -> DataFrame:
    """The page behind each name, that with the smallest id if several share it."""
    return pages.groupBy(page_name(F.col("title")).alias("target_title")).agg(F.min("doc_id").alias("target_id"))


def page_links(pages: DataFrame) -> DataFrame:
    """(doc_id, target_title, links, target_id): how often each page links to each
    name, and the page of that name, null if there is none.

    Links are counted before they are joined, so a popular target costs one row
    for each page that names it."""
    found = pages.select("doc_id", F.explode(linked_names(F.col("text"))).alias("target_title"))
    counts = found.groupBy("doc_id", "target_title").agg(F.count("*").alias("links"))
    return counts.join(_named_pages(pages), "target_title", "left").select("doc_id", "target_title", "links", "target_id")


def is_redirect(text: Column) -> Column:
    return text.rlike(REDIRECT_PATTERN)


def redirect_targets(pages: DataFrame) -> DataFrame:
    """(doc_id, status, target_id, hops): where each redirect finally leads.

    ``found``: to the page ``target_id``, no redirect itself, through ``hops``
    redirects. ``missing``: to no page. ``loop``: round in a circle. Every round
    doubles the steps that all redirects have taken, so a chain of n needs about
    log2(n) joins.
    """
    first = F.get(linked_names(F.col("text")), 0)
    begun = pages.where(is_redirect(F.col("text"))).select("doc_id", first.alias("target_title"))
    ahead = begun.join(_named_pages(pages), "target_title", "left").select("doc_id", "target_id")
    others = pages.select(F.col("doc_id").alias("target_id"), (~is_redirect(F.col("text"))).alias("final"))
    status = F.when(F.col("target_id").isNull(), "missing").when(F.col("final"), "found")
    state = written(ahead.join(others, "target_id", "left").select("doc_id", status.alias("status"), "target_id", F.lit(1).cast("long").alias("hops")), "redirects")
    redirects, steps = state.count(), 1
    while steps <= redirects and not state.where("status IS NULL").isEmpty():
        further = state.select(F.col("doc_id").alias("target_id"), F.struct("status", "target_id", "hops").alias("next"))
        moved = state.where("status IS NULL").join(further, "target_id")
        moved = moved.select("doc_id", "next.status", "next.target_id", (F.col("hops") + F.col("next.hops")).alias("hops"))
        state = written(state.where("status IS NOT NULL").unionByName(moved), "redirects")
        steps *= 2
    found = F.col("status") == "found"
    return state.select("doc_id", F.coalesce("status", F.lit("loop")).alias("status"), *[F.when(found, F.col(c)).alias(c) for c in ("target_id", "hops")])


def linked_pairs(pages: DataFrame, links: DataFrame, redirects: DataFrame) -> DataFrame:
    """Distinct (source, target) of pages that link to another, straight or
    through redirects. Redirects themselves are neither."""
    sources = links.where("target_id IS NOT NULL").join(redirects.select("doc_id"), "doc_id", "left_anti")
    ends = redirects.select(F.col("doc_id").alias("target_id"), F.struct("target_id").alias("end"))
    target = F.when(F.col("end").isNull(), F.col("target_id")).otherwise(F.col("end.target_id"))
    pairs = sources.join(ends, "target_id", "left").select(F.col("doc_id").alias("source"), target.alias("target"))
    return pairs.where("target IS NOT NULL AND source <> target").distinct()


def page_ranks(pages: DataFrame, pairs: DataFrame, tolerance: float = 1e-7, most_rounds: int = 1000) -> DataFrame:
    """(doc_id, in_pages, out_pages, rank) of every row of ``pages``.

    A reader follows a random link of a page with chance 0.85, else, and from
    pages without links, goes to any page; the rank is the share of time spent
    on a page. ``pairs`` are the links (source, target), each once. Rounds end
    when no rank changes by more than ``tolerance`` of itself.
    """
    out = pairs.groupBy(F.col("source").alias("doc_id")).agg(F.count("*").alias("out_pages"))
    into = pairs.groupBy(F.col("target").alias("doc_id")).agg(F.count("*").alias("in_pages"))
    counted = pages.select("doc_id").join(into, "doc_id", "left").join(out, "doc_id", "left").na.fill(0)
    counted = written(counted.select("doc_id", "in_pages", "out_pages"), "page-degrees")
    n = counted.count()
    if not n:
        return counted.withColumn("rank", F.lit(0.0))
    ranks = counted.withColumn("rank", F.lit(1.0 / n))
    idle = counted.where("out_pages = 0").count() / n
    for _ in range(most_rounds):
        shares = ranks.where("out_pages > 0").select(F.col("doc_id").alias("source"), (F.col("rank") / F.col("out_pages")).alias("share"))
        received = pairs.join(shares, "source").groupBy(F.col("target").alias("doc_id")).agg(F.sum("share").alias("received"))
        rank = F.lit((1 - DAMPING + DAMPING * idle) / n) + DAMPING * F.coalesce("received", F.lit(0.0))
        now = ranks.withColumnRenamed("rank", "before").join(received, "doc_id", "left").withColumn("rank", rank)
        now = written(now.select("doc_id", "in_pages", "out_pages", "before", "rank"), "page-ranks")
        change = F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))
        idle, moved = now.agg(F.coalesce(F.sum(F.when(F.col("out_pages") == 0, F.col("rank"))), F.lit(0.0)), change).first()
        ranks = now.drop("before")
        if moved <= tolerance:
            return ranks
    raise RuntimeError(f"ranks still change after {most_rounds} rounds")
