"""Dump records as a stream: the latest page table, term counts per page and
document frequencies, kept current batch by batch.

Per micro-batch: records are classified, rejected ones are quarantined, and
each page's best valid record in the batch is compared with the page table
as it stood before the batch. Pages whose record wins are the batch's
changes; only they are written to the page log, re-tokenised, and turned
into term rows and document-frequency deltas. State for batch ``n`` is read
from batches before ``n`` only, so replaying a batch recomputes the same
rows, which its commit then skips.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import pages, text
from quarry.plans.commits import CommittedTable
from quarry.streaming.runner import batch_unit, run_available

PAGE_LOG_SCHEMA = (
    "doc_id BIGINT, revision_id BIGINT, rev_timestamp TIMESTAMP, title STRING, text STRING, "
    "dump_file STRING, byte_offset BIGINT, batch BIGINT"
)
REJECTED_SCHEMA = "dump_file STRING, byte_offset BIGINT, reason STRING, record STRING"
CHANGE_SCHEMA = "doc_id BIGINT, batch BIGINT"
TF_LOG_SCHEMA = "doc_id BIGINT, term STRING, tf BIGINT, batch BIGINT"
DF_DELTA_SCHEMA = "term STRING, delta BIGINT"


def _order() -> F.Column:
    return pages.winner_order(F.col("rev_timestamp"), F.col("revision_id"), F.col("dump_file"), F.col("byte_offset"))


class PageStreamSink:
    """``foreachBatch`` handler keeping the page table, and optionally the
    term-frequency and document-frequency tables, under ``root``.

    Every ``compact_every`` batches the current state is written as
    snapshots (units named after the last batch they cover), so reading the
    state before a batch touches the latest snapshot and the few batches
    after it, not the whole history.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lexicon: DataFrame | None = None,
        stop_words: DataFrame | None = None,
        terms: bool = False,
        doc_freq: bool = False,
        compact_every: int = 20,
    ):
        self.spark = spark
        self.terms = terms or doc_freq
        self.doc_freq = doc_freq
        self.compact_every = compact_every
        self.page_log = CommittedTable(spark, f"{root}/pages", PAGE_LOG_SCHEMA)
        self.rejected = CommittedTable(spark, f"{root}/rejected", REJECTED_SCHEMA)
        self.changes = CommittedTable(spark, f"{root}/changes", CHANGE_SCHEMA)
        self.tf_log = CommittedTable(spark, f"{root}/tf", TF_LOG_SCHEMA)
        self.df_log = CommittedTable(spark, f"{root}/df", DF_DELTA_SCHEMA)
        self.snap = {
            name: CommittedTable(spark, f"{root}/snapshots/{name}", schema)
            for name, schema in (
                ("pages", PAGE_LOG_SCHEMA),
                ("changes", CHANGE_SCHEMA),
                ("tf", TF_LOG_SCHEMA),
                ("df", DF_DELTA_SCHEMA),
            )
        }
        if self.terms:
            if lexicon is None or stop_words is None:
                raise ValueError("term tables need the lexicon and the stop words")
            self.lexicon = lexicon
            self.stop_words = stop_words
            self.small_lexicon = lexicon.count() <= text.BROADCAST_ROW_LIMIT
            self.small_stop = stop_words.count() <= text.BROADCAST_ROW_LIMIT

    # state ---------------------------------------------------------------
    def _state(self, name: str, log: CommittedTable, before: int | None) -> DataFrame:
        """Rows of the latest snapshot older than ``before`` plus the log
        batches after it (and before ``before``)."""
        covered = sorted(int(u) for u in self.snap[name].commits() if before is None or int(u) < before)
        start = covered[-1] if covered else -1
        units = [u for u in log.commits() if start < int(u) and (before is None or int(u) < before)]
        rows = log.read(units=units)
        if covered:
            rows = self.snap[name].read(units=[batch_unit(start)]).unionByName(rows)
        return rows

    # views ---------------------------------------------------------------
    def page_table(self, before: int | None = None) -> DataFrame:
        """Current row per page, from the log (optionally only batches < ``before``)."""
        return pages.latest_pages_of(self._state("pages", self.page_log, before).drop("batch"))

    def latest_changes(self, before: int | None = None) -> DataFrame:
        log = self._state("changes", self.changes, before)
        return log.groupBy("doc_id").agg(F.max("batch").alias("batch"))

    def _current_terms(self, before: int | None = None) -> DataFrame:
        rows = self._state("tf", self.tf_log, before)
        return rows.join(self.latest_changes(before), ["doc_id", "batch"])

    def term_table(self, before: int | None = None) -> DataFrame:
        """(doc_id, term, tf) of each page's current revision."""
        return self._current_terms(before).select("doc_id", "term", "tf")

    def _df_sums(self, before: int | None = None) -> DataFrame:
        return self._state("df", self.df_log, before).groupBy("term").agg(F.sum("delta").alias("delta"))

    def document_frequency(self) -> DataFrame:
        return self._df_sums().where(F.col("delta") > 0).select("term", F.col("delta").cast("bigint").alias("df"))

    def rejected_records(self) -> DataFrame:
        return self.rejected.read()

    def compact(self, batch_id: int) -> None:
        """Write snapshots of the state through ``batch_id``."""
        unit = batch_unit(batch_id)
        after = batch_id + 1
        self.snap["pages"].write(
            unit, self.page_table(before=after).withColumn("batch", F.lit(batch_id).cast("bigint"))
        )
        if self.terms:
            self.snap["tf"].write(unit, self._current_terms(before=after).select("doc_id", "term", "tf", "batch"))
            self.snap["changes"].write(unit, self.latest_changes(before=after))
        if self.doc_freq:
            self.snap["df"].write(unit, self._df_sums(before=after).where(F.col("delta") != 0))

    # batches ---------------------------------------------------------------
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        unit = batch_unit(batch_id)
        classified = pages.classify_records(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.rejected.write(
                unit,
                classified.where(F.col("reason").isNotNull()).select(
                    "dump_file", "byte_offset", "reason", F.col("record")
                ),
            )
            valid = classified.where(F.col("reason").isNull()).drop("reason", "is_corrupt", "record")
            winners = pages.latest_pages(valid)
            current = self.page_table(before=batch_id).select("doc_id", _order().alias("_cur"))
            changed = (
                winners.join(current, "doc_id", "left")
                .where(F.col("_cur").isNull() | (_order() < F.col("_cur")))
                .drop("_cur")
                .withColumn("batch", F.lit(batch_id).cast("bigint"))
                .persist(StorageLevel.MEMORY_AND_DISK)
            )
            try:
                self.page_log.write(unit, changed)
                if self.terms:
                    self._write_terms(unit, batch_id, changed)
            finally:
                changed.unpersist()
        finally:
            classified.unpersist()
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def _write_terms(self, unit: str, batch_id: int, changed: DataFrame) -> None:
        annotated = text.corpus_terms(
            changed.select("doc_id", "text"),
            self.lexicon,
            self.stop_words,
            keep_empty=False,
            small_lexicon=self.small_lexicon,
            small_stop_words=self.small_stop,
        )
        new_tf = text.term_frequency(annotated).withColumn("batch", F.lit(batch_id).cast("bigint"))
        if self.doc_freq:
            # Deltas before the change log: both read state of batches < n.
            old_tf = self.term_table(before=batch_id).join(changed.select("doc_id"), "doc_id", "left_semi")
            deltas = (
                new_tf.select("term", F.lit(1).cast("bigint").alias("delta"))
                .unionByName(old_tf.select("term", F.lit(-1).cast("bigint").alias("delta")))
                .groupBy("term")
                .agg(F.sum("delta").alias("delta"))
                .where(F.col("delta") != 0)
            )
            self.df_log.write(unit, deltas)
        self.tf_log.write(unit, new_tf)
        self.changes.write(unit, changed.select("doc_id", "batch"))


def stream_pages(
    spark: SparkSession,
    records: DataFrame,
    root: str,
    checkpoint: str,
    lexicon: DataFrame | None = None,
    stop_words: DataFrame | None = None,
    terms: bool = False,
    doc_freq: bool = False,
    compact_every: int = 20,
) -> PageStreamSink:
    """Run a stream of dump records (``dump_file``, ``byte_offset``,
    ``record``) into the tables under ``root`` until it has caught up."""
    sink = PageStreamSink(spark, root, lexicon, stop_words, terms, doc_freq, compact_every)
    run_available(records.select("dump_file", "byte_offset", "record"), sink, checkpoint)
    return sink
