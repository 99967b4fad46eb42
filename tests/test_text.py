from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators import pages, text
from tests import python_corpus as ref


@pytest.fixture(scope="module")
def lexicon(spark):
    rows = [("mice", "mouse"), ("ran", "run"), ("the", "the"), ("cats", "cat"), ("a", "a")]
    return spark.createDataFrame(rows, "form STRING, lemma STRING")


@pytest.fixture(scope="module")
def stop(spark):
    # One word per line, untrimmed: 'the' only, plus a padded line and a comment.
    return spark.createDataFrame([("the",), ("and ",), ("# comment",), ("",), ("the",)], "word STRING")


def test_tokens_and_sentences(spark, lexicon):
    docs = spark.createDataFrame([(1, "Mice ran. Zorp ran!")], "doc_id BIGINT, text STRING")
    rows = text.lemmatize_corpus(text.tokenize_corpus(docs), lexicon).orderBy("sentence_idx", "token_idx").collect()
    assert [(r.sentence_idx, r.token_idx, r.lemma) for r in rows] == [(0, 0, "mouse"), (0, 1, "run"), (1, 0, "Zorp"), (1, 1, "run")]


def test_token_pattern_edges(spark):
    docs = spark.createDataFrame(
        [(1, "co-op abc1 don't [[Kessa|kessas]] é́ -x- a--b ..! 3.14")], "doc_id BIGINT, text STRING"
    )
    rows = text.tokenize_corpus(docs).orderBy("sentence_idx", "token_idx").collect()
    got = [(r.sentence_idx, r.token) for r in rows]
    assert got == [
        (0, "co-op"), (0, "abc1"), (0, "don"), (0, "t"), (0, "Kessa"), (0, "kessas"), (0, "é́"),
        (0, "x"), (0, "a"), (0, "b"), (1, "3"), (2, "14"),
    ]


def test_fixture_terms_and_frequencies(spark, stop):
    # Lemmas equal tokens here: the lexicon is empty.
    empty_lex = spark.createDataFrame([], "form STRING, lemma STRING")
    docs = spark.createDataFrame(
        [(1, "The cat the Cat cat ox abc1 dog"), (2, "cat été co-op"), (3, "the a"), (4, "")],
        "doc_id BIGINT, text STRING",
    )
    terms = text.corpus_terms(docs, empty_lex, stop)
    maps = {r.doc_id: r.term_counts for r in text.term_frequency_maps(terms).collect()}
    assert maps == {1: {"the": 1, "cat": 3, "dog": 1}, 2: {"cat": 1, "été": 1}, 3: {}, 4: {}}
    lists = {r.doc_id: r.terms for r in text.document_terms(terms).collect()}
    assert lists == {1: ["the", "cat", "cat", "cat", "dog"], 2: ["cat", "été"], 3: [], 4: []}
    df = {r.term: r.df for r in text.document_frequency(text.term_frequency(terms)).collect()}
    assert df == {"cat": 2, "the": 1, "dog": 1, "été": 1}
    stats = {r.doc_id: (r.n_tokens, r.n_terms, r.n_distinct) for r in text.document_term_stats(terms).collect()}
    assert stats == {1: (8, 5, 3), 2: (3, 2, 2), 3: (2, 0, 0), 4: (0, 0, 0)}


@pytest.mark.parametrize(
    "word, ok",
    [("abc", True), ("été", True), ("中文字", True), ("ab", False), ("ab1", False), ("abc\n", False),
     ("été", False), ("ab\U0001D400", False), ("co-op", False), ("don't", False), ("ÉTÉ", True)],
)
def test_letter_terms(spark, word, ok):
    df = spark.createDataFrame([(word,)], "lemma STRING")
    assert (text.filter_terms(df).count() == 1) is ok


def test_stop_words_before_lower_case(spark, stop):
    lemmas = spark.createDataFrame([(1, 0, 0, "The"), (1, 0, 1, "the"), (1, 0, 2, "and"), (1, 0, 3, "and ")],
                                   "doc_id BIGINT, sentence_idx INT, token_idx INT, lemma STRING")
    got = sorted(r.term for r in text.remove_stop_words(lemmas, stop).collect())
    assert got == ["and", "the"]


def test_stop_word_list_is_exact_lines(spark, stop):
    assert sorted(r.word for r in text.stop_word_list(stop).collect()) == ["", "# comment", "and ", "the"]


def test_lemma_coverage(spark, lexicon):
    docs = spark.createDataFrame([(1, "Mice ran and ran"), (2, "")], "doc_id BIGINT, text STRING")
    row = text.lemma_coverage(text.lemmatize_corpus(text.tokenize_corpus(docs, keep_empty=True), lexicon)).first()
    assert (row.tokens, row.in_lexicon, row.share) == (4, 3, 0.75)
    empty = spark.createDataFrame([], "doc_id BIGINT, text STRING")
    row = text.lemma_coverage(text.lemmatize_corpus(text.tokenize_corpus(empty), lexicon)).first()
    assert (row.tokens, row.share) == (0, None)


def test_top_terms_order(spark):
    totals = spark.createDataFrame(
        [("b", 5, 2), ("a", 5, 2), ("c", 9, 2), ("d", 1, 3), ("Z", 5, 2)], "term STRING, total BIGINT, df BIGINT"
    )
    got = [(r.rank, r.term) for r in text.top_terms(totals, 4).collect()]
    assert got == [(1, "d"), (2, "c"), (3, "Z"), (4, "a")]


def test_whole_chain_matches_python_on_odd_table(spark, odd_tables):
    records = spark.read.parquet(f"{odd_tables}/dump_records.parquet")
    lex_df = spark.read.parquet(f"{odd_tables}/lemma_lexicon.parquet")
    stop_df = spark.read.parquet(f"{odd_tables}/stop_words.parquet")
    docs = pages.latest_pages(pages.filter_valid_pages(pages.extract_pages(records)))
    got = {(r.doc_id, r.term): r.tf for r in text.term_frequency(text.corpus_terms(docs.select("doc_id", "text"), lex_df, stop_df)).collect()}

    raw = [(r[0], r[1], ref.parse(r[2])) for r in records.select("dump_file", "byte_offset", "record").collect()]
    latest = {pid: r[4] for pid, r in ref.latest(raw).items()}
    lexicon = {r.form: r.lemma for r in lex_df.collect()}
    stop = {r.word for r in stop_df.collect() if r.word is not None}
    expected = ref.term_frequency(latest, lexicon, stop)
    assert got == expected
    assert sum(got.values()) == sum(len(ref.doc_terms(t, lexicon, stop)) for t in latest.values())


def test_corpus_plan_keeps_tokens_unshuffled(spark, tables):
    from quarry.plans import corpus

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = corpus.term_frequency(spark, tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One exchange for the pages, one for the distinct stop words, none for tokens.
    assert plan.count("Exchange hashpartitioning") == 2
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("from_xml(") == 1, "the records are parsed once"
