"""Jobs on the links between the current pages of a dump.

They read the table ``dump_records`` (dump_file, byte_offset, dumped_at, record).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import links
from quarry.plans.corpus import latest_documents
from quarry.session import run_dir
from quarry.sources.tables import written


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written(latest_documents(spark, tables_dir).select("doc_id", "title", "text"), "pages")


def page_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which names each page links to, how often, and the page of that name."""
    return links.page_links(_pages(spark, tables_dir))


def page_redirect_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page to which each redirect finally leads, or why there is none."""
    return links.redirect_targets(_pages(spark, tables_dir))


def page_rank_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Rank all pages by the links between them.

    Writes the tables ``linked_pairs`` and ``ranks`` under ``out``, a folder for
    this run alone (by default a fresh one), and returns the ranks."""
    out = out or run_dir(spark, "page-ranks")
    pages = _pages(spark, tables_dir)
    redirects = links.redirect_targets(pages)
    pairs = written(links.linked_pairs(pages, links.page_links(pages), redirects), "pairs", f"{out}/linked_pairs")
    own = pages.where(~links.is_redirect(F.col("text"))).select("doc_id", "title")
    ranks = links.page_ranks(own, pairs).join(own, "doc_id").select("doc_id", "title", "in_pages", "out_pages", "rank")
    return written(ranks, "ranks", f"{out}/ranks")
