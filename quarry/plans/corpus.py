"""The corpus job and its parts, from the dump records, the lemma lexicon
and the stop-word list.

Tables read from ``tables_dir``: ``dump_records`` (dump_file, byte_offset,
dumped_at, record), ``lemma_lexicon`` (form, lemma, tag) and ``stop_words``
(word).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import pages, search, text, topics
from quarry.plans.commits import VersionedTable
from quarry.plans.ingest import merge_dump_files, run_corpus_counts, stage_by_file
from quarry.session import run_dir
from quarry.sources.tables import read_table, spread, table_path, written

KEEP = ("dump_file", "byte_offset")


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dump_records")


def dump_page_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record parsed into its five page fields, malformed ones flagged."""
    return pages.extract_pages(_records(spark, tables_dir))


def dump_valid_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed records with all five fields present."""
    return pages.filter_valid_pages(pages.extract_pages(_records(spark, tables_dir)))


def dump_rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that are not valid pages, with the reason."""
    return pages.reject_records(_records(spark, tables_dir))


def latest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: one row per page, its current valid revision."""
    return pages.latest_pages(dump_valid_pages(spark, tables_dir))


def dump_latest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_documents(spark, tables_dir).select(*pages.PAGE_COLUMNS)


def dump_page_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write which record of each page was current from when to when.

    ``pages.pages_at`` reads the page table of any past time from it. ``out`` is
    a folder for this run alone, by default a fresh one."""
    valid = pages.filter_valid_pages(pages.extract_pages(_records(spark, tables_dir), keep=KEEP + ("dumped_at",)))
    return written(pages.page_history(valid), "page-history", out)


def dump_repeated_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages.repeated_revisions(dump_valid_pages(spark, tables_dir))


def dump_late_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = pages.filter_valid_pages(
        pages.extract_pages(_records(spark, tables_dir), keep=KEEP + ("dumped_at",))
    )
    return pages.late_revisions(valid)


def dump_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file: records, valid, rejected and late counts, and its dump time."""
    classified = pages.classify_records(_records(spark, tables_dir), keep=KEEP + ("dumped_at",))
    counts = classified.groupBy("dump_file").agg(
        F.max("dumped_at").alias("dumped_at"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    late = pages.late_revisions(classified.where(F.col("reason").isNull())).groupBy("dump_file").agg(
        F.count(F.lit(1)).alias("late")
    )
    return counts.join(late, "dump_file", "left").select(
        "dump_file", "dumped_at", "records", "valid", "rejected", F.coalesce("late", F.lit(0)).cast("bigint").alias("late")
    )


def stop_word_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.stop_word_list(_stop(spark, tables_dir))


def _lexicon(spark, tables_dir):
    # Lookup tables are broadcast, so they are read as they are.
    return read_table(spark, tables_dir, "lemma_lexicon", spread_small=False)


def _stop(spark, tables_dir):
    return read_table(spark, tables_dir, "stop_words", spread_small=False)


def corpus_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.tokenize_corpus(latest_documents(spark, tables_dir).select("doc_id", "text"))


def corpus_lemmas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.lemmatize_corpus(corpus_tokens(spark, tables_dir), _lexicon(spark, tables_dir)).select(
        "doc_id", "sentence_idx", "token_idx", "token", "lemma"
    )


def corpus_letter_lemmas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.filter_terms(corpus_lemmas(spark, tables_dir)).select("doc_id", "sentence_idx", "token_idx", "lemma")


def _annotated(spark, tables_dir, keep_empty=True):
    docs = latest_documents(spark, tables_dir).select("doc_id", "text")
    return text.corpus_terms(docs, _lexicon(spark, tables_dir), _stop(spark, tables_dir), keep_empty)


def corpus_stop_word_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    terms = _annotated(spark, tables_dir, keep_empty=False)
    return terms.where(F.col("term").isNotNull()).select("doc_id", "sentence_idx", "token_idx", "term")


def document_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.document_terms(_annotated(spark, tables_dir))


def term_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.term_frequency(_annotated(spark, tables_dir, keep_empty=False))


def term_frequency_maps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.term_frequency_maps(_annotated(spark, tables_dir))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.document_frequency(term_frequency(spark, tables_dir))


def corpus_tf_idf(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the weight of every term of every page, and return the table.

    The term frequencies are written first, as they are read twice. A run with
    the same ``out`` replaces the table; the default is a fresh folder."""
    out = out or run_dir(spark, "term-weights")
    tf = VersionedTable(spark, f"{out}/term_frequency", "doc_id BIGINT, term STRING, tf BIGINT")
    tf.write(term_frequency(spark, tables_dir))
    weights = VersionedTable(spark, f"{out}/weights", "doc_id BIGINT, term STRING, tf BIGINT, df BIGINT, n_docs BIGINT, weight DOUBLE")
    weights.write(text.term_weights(tf.read(), latest_documents(spark, tables_dir).count()))
    return weights.read()


def corpus_page_keywords(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` terms that set each page most apart from the others, with its title."""
    titles = latest_documents(spark, tables_dir).select("doc_id", "title")
    found = text.keywords(corpus_tf_idf(spark, tables_dir), n)
    return found.join(titles, "doc_id").select("doc_id", "rank", "title", "term", "weight")


def corpus_topics(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` main topics of the corpus by latent semantic analysis: the
    strongest directions of the term weights, with every term's share in each."""
    weights = corpus_tf_idf(spark, tables_dir).select(F.col("doc_id").alias("row"), F.col("term").alias("column"), F.col("weight").alias("value"))
    found = topics.strongest_directions(weights, n)
    return found.select(F.col("direction").cast("int").alias("topic"), F.col("column").alias("term"), "singular_value", "loading")


def corpus_search_job(spark: SparkSession, tables_dir: str, queries: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Index the whole corpus and answer a batch of queries with ten pages each.

    ``queries`` holds texts in column ``query``; without it every page title is
    one. The index is written under ``out``, a folder for this run alone (by
    default a fresh one), and the answers come from the written index."""
    titles = written(latest_documents(spark, tables_dir).select("doc_id", "title"), "titles")
    index = search.build_index(term_frequency(spark, tables_dir), titles.count(), out or run_dir(spark, "search-index"))
    asked = (titles.select(F.col("title").alias("query")) if queries is None else queries).select(F.col("query").alias("doc_id"), F.col("query").alias("text"))
    terms = text.corpus_terms(asked.distinct(), _lexicon(spark, tables_dir), _stop(spark, tables_dir), keep_empty=False)
    found = search.search(index, terms.where("term IS NOT NULL").select(F.col("doc_id").alias("query"), "term").distinct())
    return found.join(titles, "doc_id").select("query", "rank", "doc_id", "title", "score")


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbouring terms that stand together more often than chance has it."""
    return text.collocations(corpus_stop_word_filter(spark, tables_dir))


def corpus_term_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.term_totals(term_frequency(spark, tables_dir))


def corpus_top_terms(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    return text.top_terms(corpus_term_totals(spark, tables_dir), n)


def document_term_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.document_term_stats(_annotated(spark, tables_dir))


def corpus_lemma_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokens = corpus_tokens(spark, tables_dir)
    return text.lemma_coverage(text.lemmatize_corpus(tokens, _lexicon(spark, tables_dir)))


def corpus_approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.approx_vocabulary_size(term_frequency(spark, tables_dir))


def corpus_approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms that make up about a thousandth of the corpus or more, with
    approximate totals, in bounded memory."""
    return text.approx_top_terms(corpus_stop_word_filter(spark, tables_dir))


def corpus_term_preview_from_paths(
    spark: SparkSession, dump_path: str, stop_words_path: str, lexicon_path: str, n: int = 30
) -> DataFrame:
    """The project's main job: term-count maps of the ``n`` corpus documents
    with the smallest ids.

    The records are chosen by their keys alone. Then the chosen ones, ``n`` and
    their copies, are read again with their texts, merged and tokenised.
    """
    records = spread(spark.read.parquet(dump_path))
    keys = pages.first_page_keys(pages.filter_valid_pages(pages.extract_pages(records)), n)
    chosen = spark.read.parquet(dump_path).join(F.broadcast(keys), list(KEEP), "left_semi")
    first = pages.latest_pages(pages.filter_valid_pages(pages.extract_pages(chosen))).select("doc_id", "text")
    terms = text.corpus_terms(first, spark.read.parquet(lexicon_path), spark.read.parquet(stop_words_path))
    return text.term_frequency_maps(terms)


def corpus_term_glance(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    """A cheap look at the start of a dump: term-count maps of the first
    ``n`` valid page records in dump order (dump file, then byte offset),
    without merging revisions across dumps.

    Rows with the same (dump_file, byte_offset) are copies of one record, so
    the first ``n`` distinct keys are chosen (a partially aggregated pass over
    two small columns, then a top-n), joined back by broadcast (``n`` rows)
    and their copies dropped. No text is shuffled.
    """
    records = read_table(spark, tables_dir, "dump_records")
    valid = pages.keyed_pages(pages.filter_valid_pages(pages.extract_pages(records)))
    keys = valid.select("dump_file", "byte_offset").distinct().orderBy("dump_file", "byte_offset").limit(n)
    first = (
        valid.join(F.broadcast(keys), ["dump_file", "byte_offset"], "left_semi")
        .dropDuplicates(["dump_file", "byte_offset"])
        .select(F.struct("dump_file", "byte_offset", F.col("page_key").alias("doc_id")).alias("doc_id"), "text")
    )
    terms = text.corpus_terms(first, _lexicon(spark, tables_dir), _stop(spark, tables_dir))
    return text.term_frequency_maps(terms).select("doc_id.*", "term_counts")


def corpus_term_preview(spark: SparkSession, tables_dir: str, n: int = 30) -> DataFrame:
    return corpus_term_preview_from_paths(
        spark,
        table_path(tables_dir, "dump_records"),
        table_path(tables_dir, "stop_words"),
        table_path(tables_dir, "lemma_lexicon"),
        n,
    )


def corpus_term_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the corpus job over the whole dump into a fresh folder; returns
    the written term-frequency table."""
    job = run_corpus_counts(
        spark, _records(spark, tables_dir), _lexicon(spark, tables_dir), _stop(spark, tables_dir), run_dir(spark, "corpus-counts")
    )
    return job.tf.read()


def dump_page_merge(spark: SparkSession, tables_dir: str, stop_after: int | None = None) -> DataFrame:
    """Merge the dump files one by one, in dump order, into a fresh page
    table; returns the table after the last merge.

    The records are first staged once, partitioned by dump file, so each
    merge reads only its files' records."""
    root = run_dir(spark, "page-merge")
    records = stage_by_file(spark, _records(spark, tables_dir), "dump_file", f"{root}/staging")
    files = [
        (r["dumped_at"], r["dump_file"])
        for r in records.groupBy("dump_file").agg(F.max("dumped_at").alias("dumped_at")).collect()
    ]

    def read(names):
        return records.where(F.col("dump_file").isin(names))

    job = merge_dump_files(spark, files, read, root, stop_after, read_files=read)
    return job.page_table()


# DuckDB SQL for the stop-word list, over the table stop_words.
STOP_WORD_LIST_SQL = "SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL"
