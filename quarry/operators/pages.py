"""Wiki dump page records: parsing, validity, merging and audits.

A record is the raw XML of one ``<page>`` element. Parsing runs in the JVM
through ``from_xml`` in permissive mode, so a malformed record is flagged
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Only the fields a page needs; everything else in the record is skipped.
PAGE_SCHEMA = (
    "title STRING, id STRING, "
    "revision ARRAY<STRUCT<id: STRING, timestamp: STRING, text: STRING>>, "
    "_corrupt_record STRING"
)
PAGE_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
    "rowTag": "page",
}
FIELDS = ["title", "page_id", "revision_id", "rev_timestamp", "text"]
# Rejection reasons, in the order the fields are checked.
REASONS = ["missing_title", "missing_page_id", "missing_revision_id", "missing_timestamp", "missing_text"]
MALFORMED = "malformed"
# Page and revision ids are decimal integers, surrounding white space ignored.
INTEGER_PATTERN = r"\A\s*([0-9]+)\s*\z"
# Revision times look like 2025-01-31T12:00:00Z.
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"

PAGE_COLUMNS = ["doc_id", "revision_id", "rev_timestamp", "title", "text", "dump_file", "byte_offset"]


def extract_pages(records: DataFrame, record_col: str = "record", keep: tuple[str, ...] = ("dump_file", "byte_offset")) -> DataFrame:
    """Title, page id and the last revision's id, timestamp and text of each record.

    Contents are entity-decoded with white space kept; an empty element gives
    '' and a missing one null. ``is_corrupt`` marks records that are not
    well-formed XML, whose five fields are then null. One row per input row.
    """
    # The parser stops at the end of the root element; only white space and
    # comments may follow.
    record = F.col(record_col)
    end = F.instr(record, "</page")
    rest = F.substring(record, end + len("</page"), F.length(record))
    trailing = (end > 0) & ~rest.rlike(r"(?s)\A\s*+>\s*+(?:<!--.*?-->\s*+)*+\z")
    parsed = records.select(
        *keep,
        trailing.alias("_trailing"),
        F.inline(F.array(F.from_xml(F.col(record_col), PAGE_SCHEMA, PAGE_XML_OPTIONS))),
    )
    bad = F.col("_corrupt_record").isNotNull() | F.coalesce("_trailing", F.lit(False))
    last = F.try_element_at(F.col("revision"), F.lit(-1))
    values = {
        "title": F.col("title"),
        "page_id": F.col("id"),
        "revision_id": last.getField("id"),
        "rev_timestamp": last.getField("timestamp"),
        "text": last.getField("text"),
    }
    return parsed.select(
        *keep,
        *[F.when(~bad, v).alias(k) for k, v in values.items()],
        bad.alias("is_corrupt"),
    )


def _validity(pages: DataFrame) -> DataFrame:
    reason = F.when(F.col("is_corrupt"), F.lit(MALFORMED))
    for field, name in zip(FIELDS, REASONS):
        reason = reason.when(F.col(field).isNull(), F.lit(name))
    return pages.withColumn("reason", reason)


def filter_valid_pages(pages: DataFrame) -> DataFrame:
    """Pages that parsed and have all five fields present (empty values pass)."""
    cond = ~F.col("is_corrupt")
    for field in FIELDS:
        cond = cond & F.col(field).isNotNull()
    return pages.where(cond).drop("is_corrupt")


def classify_records(records: DataFrame, record_col: str = "record", keep: tuple[str, ...] = ("dump_file", "byte_offset")) -> DataFrame:
    """Parsed pages plus the raw record and ``reason``: null for a valid page,
    otherwise 'malformed' or the first missing field."""
    pages = extract_pages(records, record_col, keep=keep + (record_col,))
    return _validity(pages)


def reject_records(records: DataFrame, record_col: str = "record", keep: tuple[str, ...] = ("dump_file", "byte_offset")) -> DataFrame:
    """Records that are not valid pages, each with one reason."""
    return (
        classify_records(records, record_col, keep)
        .where(F.col("reason").isNotNull())
        .select(*keep, "reason", F.col(record_col).alias("record"))
    )


def _integer(col: Column) -> Column:
    return F.regexp_extract(col, INTEGER_PATTERN, 1).try_cast("bigint")


def _timestamp(col: Column) -> Column:
    return F.when(col.rlike(TIMESTAMP_PATTERN), F.try_to_timestamp(col, F.lit(TIMESTAMP_FORMAT)))


def keyed_pages(valid: DataFrame) -> DataFrame:
    """Valid pages with integer ids and a well-formed UTC revision time.

    Adds ``page_key`` and ``revision_key`` (BIGINT) and ``rev_ts`` (TIMESTAMP);
    rows where any of them cannot be read are left out.
    """
    return (
        valid.withColumn("page_key", _integer(F.col("page_id")))
        .withColumn("revision_key", _integer(F.col("revision_id")))
        .withColumn("rev_ts", _timestamp(F.col("rev_timestamp")))
        .where(F.col("page_key").isNotNull() & F.col("revision_key").isNotNull() & F.col("rev_ts").isNotNull())
    )


def winner_order(ts: Column, revision: Column, dump_file: Column, byte_offset: Column) -> Column:
    """Ascending sort key under which the first row is the page's current one:
    latest revision time, then larger revision id, then smaller file, then
    smaller offset."""
    return F.struct(
        (-F.unix_micros(ts)).alias("neg_ts"),
        (-revision).alias("neg_rev"),
        dump_file.alias("file"),
        byte_offset.alias("offset"),
    )


def first_page_keys(valid: DataFrame, n: int) -> DataFrame:
    """(dump_file, byte_offset) of the current record of the ``n`` pages with
    the smallest ids. Only keys are shuffled, no titles or texts."""
    order = winner_order(F.col("rev_ts"), F.col("revision_key"), F.col("dump_file"), F.col("byte_offset"))
    current = keyed_pages(valid).groupBy("page_key").agg(F.min(order).alias("_current"))
    first = current.orderBy("page_key").limit(n)
    return first.select(F.col("_current.file").alias("dump_file"), F.col("_current.offset").alias("byte_offset"))


def latest_pages(valid: DataFrame, by_file: bool = False) -> DataFrame:
    """One row per page id: its current revision, whatever the dump order.
    With ``by_file`` one row per page id and dump file: the file's own winner.

    An aggregate with ``min_by`` keeps the winner (sort-based, since the
    buffer holds text, and so free to spill); partial aggregation picks a
    winner per task before the shuffle, so a page with many records sends
    one row per task, not all its records. The result is
    hash-partitioned by ``doc_id``, which later per-document aggregations
    reuse without another shuffle.
    """
    keyed = keyed_pages(valid)
    order = winner_order(F.col("rev_ts"), F.col("revision_key"), F.col("dump_file"), F.col("byte_offset"))
    payload = F.struct(
        F.col("revision_key").alias("revision_id"),
        F.col("rev_ts").alias("rev_timestamp"),
        "title",
        "text",
        "dump_file",
        "byte_offset",
    )
    return (
        keyed.groupBy(F.col("page_key").alias("doc_id"), *([F.col("dump_file").alias("_file")] if by_file else []))
        .agg(F.min_by(payload, order).alias("w"))
        .select("doc_id", "w.*")
    )


def latest_pages_of(table: DataFrame) -> DataFrame:
    """One row per ``doc_id`` from rows already shaped like ``latest_pages``
    output: the row that wins under the same rule."""
    order = winner_order(F.col("rev_timestamp"), F.col("revision_id"), F.col("dump_file"), F.col("byte_offset"))
    payload = F.struct(*[c for c in PAGE_COLUMNS if c != "doc_id"])
    return table.groupBy("doc_id").agg(F.min_by(payload, order).alias("w")).select("doc_id", "w.*")


def page_history(valid: DataFrame) -> DataFrame:
    """The columns of ``latest_pages`` with ``valid_from`` and ``valid_to``: the
    periods in which each record was its page's current one.

    ``valid`` must carry ``dumped_at``. A record enters when its dump arrives, if
    it wins over all earlier records of the page, and leaves when another does.
    Only keys are compared: the winner of each page and dump first, then, among
    those few, the ones that win over all before them. Texts are joined to them.
    """
    order = winner_order(F.col("rev_ts"), F.col("revision_key"), F.col("dump_file"), F.col("byte_offset"))
    keyed = keyed_pages(valid)
    per_dump = keyed.groupBy(F.col("page_key").alias("doc_id"), "dumped_at").agg(F.min(order).alias("best"))
    page = Window.partitionBy("doc_id").orderBy("dumped_at")
    before = F.min("best").over(page.rowsBetween(Window.unboundedPreceding, -1))
    entered = per_dump.withColumn("before", before).where(F.col("before").isNull() | (F.col("best") < F.col("before")))
    periods = entered.select(
        "doc_id",
        F.col("dumped_at").alias("valid_from"),
        F.lead("dumped_at").over(page).alias("valid_to"),
        F.col("best.file").alias("dump_file"),
        F.col("best.offset").alias("byte_offset"),
    )
    fields = keyed.select(
        F.col("page_key").alias("doc_id"), "dump_file", "byte_offset", F.col("revision_key").alias("revision_id"), F.col("rev_ts").alias("rev_timestamp"), "title", "text"
    )
    joined = periods.join(fields, ["doc_id", "dump_file", "byte_offset"]).dropDuplicates(["doc_id", "valid_from"])
    return joined.select("doc_id", "valid_from", "valid_to", "revision_id", "rev_timestamp", "title", "text", "dump_file", "byte_offset")


def pages_at(history: DataFrame, time: Column) -> DataFrame:
    """The page table of a past time, as ``latest_pages`` gave it then."""
    then = history.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))
    return then.select(*PAGE_COLUMNS)


def repeated_revisions(valid: DataFrame) -> DataFrame:
    """(page, revision) pairs held by two or more valid records, with how many
    copies, in how many files, and whether all copies share one text."""
    keyed = valid.select(
        _integer(F.col("page_id")).alias("page_id"),
        _integer(F.col("revision_id")).alias("revision_id"),
        "dump_file",
        "text",
    ).where(F.col("page_id").isNotNull() & F.col("revision_id").isNotNull())
    return (
        keyed.groupBy("page_id", "revision_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("dump_file").alias("n_files"),
            (F.min("text") == F.max("text")).alias("same_text"),
        )
        .where(F.col("copies") >= 2)
    )


def late_revisions(valid: DataFrame) -> DataFrame:
    """Valid records whose revision is older than one an earlier dump held.

    ``valid`` must carry ``dumped_at``. The records of each page are first
    reduced to the newest revision time per dump time, which bounds a busy
    page to one row per dump; a running maximum over strictly earlier dump
    times is taken on that small table and the records are compared with it.
    """
    keyed = keyed_pages(valid).select(
        "dump_file", "byte_offset", F.col("page_key").alias("page_id"), "dumped_at", F.col("rev_ts").alias("rev_timestamp")
    )
    per_dump = keyed.groupBy("page_id", "dumped_at").agg(F.max("rev_timestamp").alias("newest"))
    w = Window.partitionBy("page_id").orderBy("dumped_at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_dump.select("page_id", "dumped_at", F.max("newest").over(w).alias("newest_earlier"))
    return (
        keyed.join(earlier, ["page_id", "dumped_at"])
        .where(F.col("rev_timestamp") < F.col("newest_earlier"))
        .select("dump_file", "byte_offset", "page_id", "dumped_at", "rev_timestamp", "newest_earlier")
    )
