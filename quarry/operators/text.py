"""Corpus text: sentences, tokens, lemmas, terms and their frequencies.

The chain is one Catalyst plan. Documents come hash-partitioned by
``doc_id`` (see ``pages.latest_pages``); tokens are exploded in place, the
lexicon and the stop-word list are joined by broadcast after a size check,
and every per-document aggregate reuses the documents' partitioning, so the
token rows themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import SENTENCE_PATTERN, TOKEN_PATTERN, is_letter_term
from quarry.sources.tables import written

# Lookup tables above this many rows are joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, known: bool | None = None) -> DataFrame:
    """Hint a broadcast only after counting the rows of the table, unless the
    caller already knows (``known``) whether it fits."""
    small = df.count() <= max_rows if known is None else known
    return F.broadcast(df) if small else df


def stop_word_list(stop_words: DataFrame, word_col: str = "word") -> DataFrame:
    """The distinct lines of a stop-word file, exactly as written."""
    return stop_words.select(F.col(word_col).alias("word")).where(F.col("word").isNotNull()).distinct()


def tokenize_corpus(
    docs: DataFrame,
    text_col: str = "text",
    sentence_pattern: str = SENTENCE_PATTERN,
    token_pattern: str = TOKEN_PATTERN,
    keep_empty: bool = False,
) -> DataFrame:
    """Rows (doc_id, sentence_idx, token_idx, token) in text order.

    Sentences are the matches of ``sentence_pattern`` numbered from 0, also
    when they hold no token; tokens are the matches of ``token_pattern``
    within a sentence, numbered from 0. Case is kept. With ``keep_empty`` a
    document or sentence without tokens keeps one row with a null token, so
    that per-document aggregates see every document without a join back.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    sentences = docs.select(
        "doc_id",
        explode(F.regexp_extract_all(F.col(text_col), F.lit(sentence_pattern), 0)).alias("sentence_idx", "sentence"),
    )
    return sentences.select(
        "doc_id",
        F.col("sentence_idx").cast("int").alias("sentence_idx"),
        explode(F.regexp_extract_all("sentence", F.lit(token_pattern), 0)).alias("token_idx", "token"),
    ).select("doc_id", "sentence_idx", F.col("token_idx").cast("int").alias("token_idx"), "token")


def lemmatize_corpus(tokens: DataFrame, lexicon: DataFrame, small: bool | None = None) -> DataFrame:
    """Adds ``lemma`` and ``in_lexicon``.

    The lemma is the lexicon's entry for the lower-cased token; on a miss it
    is the token itself, case kept. The lexicon must be unique on ``form``.
    """
    lex = broadcast_if_small(lexicon.select(F.col("form").alias("_form"), F.col("lemma").alias("_lemma")), known=small)
    return (
        tokens.join(lex, F.lower(F.col("token")) == F.col("_form"), "left")
        .withColumn("in_lexicon", F.col("_form").isNotNull())
        .withColumn("lemma", F.coalesce(F.col("_lemma"), F.col("token")))
        .drop("_form", "_lemma")
    )


def annotate_terms(lemmas: DataFrame, stop_words: DataFrame, min_length: int = 3, small: bool | None = None) -> DataFrame:
    """Adds ``term``: the lower-cased lemma when it is a letters-only word of at
    least ``min_length`` characters and not a stop word, else null.

    The stop-word test is exact and comes before lower-casing, so with the
    line 'the' a lemma 'The' survives as the term 'the'.
    """
    stop = broadcast_if_small(stop_word_list(stop_words).select(F.col("word").alias("_stop")), known=small)
    return (
        lemmas.join(stop, F.col("lemma") == F.col("_stop"), "left")
        .withColumn(
            "term",
            F.when(is_letter_term(F.col("lemma"), min_length) & F.col("_stop").isNull(), F.lower(F.col("lemma"))),
        )
        .drop("_stop")
    )


def filter_terms(lemmas: DataFrame, min_length: int = 3) -> DataFrame:
    """Lemmas longer than two characters made only of BMP letters."""
    return lemmas.where(is_letter_term(F.col("lemma"), min_length))


def remove_stop_words(lemmas: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drops lemmas equal to a stop-word line and lower-cases the rest into ``term``."""
    stop = broadcast_if_small(stop_word_list(stop_words))
    return lemmas.join(stop, F.col("lemma") == F.col("word"), "left_anti").withColumn("term", F.lower(F.col("lemma")))


def corpus_terms(
    docs: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    keep_empty: bool = True,
    small_lexicon: bool | None = None,
    small_stop_words: bool | None = None,
) -> DataFrame:
    """Every token with its lemma and term (null when filtered out). By
    default each document without tokens keeps one row with a null token.
    The ``small_*`` flags skip the size checks when the caller has made them."""
    tokens = tokenize_corpus(docs, keep_empty=keep_empty)
    lemmas = lemmatize_corpus(tokens, lexicon, small_lexicon)
    return annotate_terms(lemmas, stop_words, small=small_stop_words)


def document_terms(terms: DataFrame) -> DataFrame:
    """Each document's terms in text order with repeats; [] when it has none.

    ``terms`` comes from ``corpus_terms`` with ``keep_empty``, so documents
    without terms are present as rows with a null term.
    """
    kept = F.when(F.col("term").isNotNull(), F.struct("sentence_idx", "token_idx", "term"))
    return (
        terms.groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(kept)).alias("_t"))
        .select("doc_id", F.transform("_t", lambda s: s["term"]).alias("terms"))
    )


def term_frequency(terms: DataFrame) -> DataFrame:
    """Rows (doc_id, term, tf): how often each term occurs in each document."""
    return terms.where(F.col("term").isNotNull()).groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def term_frequency_maps(terms: DataFrame) -> DataFrame:
    """Each document with its term -> count map; an empty map when it has no terms."""
    counts = terms.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    entry = F.when(F.col("term").isNotNull(), F.struct("term", "tf"))
    return counts.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(entry)).alias("term_counts"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """Number of documents containing each term."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def term_weights(tf: DataFrame, n_docs: int) -> DataFrame:
    """Each term frequency with ``weight`` = tf * ln(n_docs / df): how much
    the term sets its document apart, 0 for a term that all documents hold."""
    weight = F.col("tf") * F.ln(F.lit(n_docs) / F.col("df"))
    return tf.join(document_frequency(tf), "term").select(
        "doc_id", "term", "tf", "df", F.lit(n_docs).cast("bigint").alias("n_docs"), weight.alias("weight")
    )


def keywords(weights: DataFrame, n: int = 10) -> DataFrame:
    """Each document's ``n`` heaviest terms as (doc_id, rank, term, weight);
    weights equal to 9 decimals are ties and go by term."""
    order = Window.partitionBy("doc_id").orderBy(F.round("weight", 9).desc(), "term")
    ranked = weights.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("doc_id", "rank", "term", "weight")


def collocations(terms: DataFrame, least_pairs: int = 5, least_score: float = 10.83) -> DataFrame:
    """(first, second, pairs, score): terms that follow each other directly, at
    least ``least_pairs`` times and more often than chance.

    ``terms`` holds (doc_id, sentence_idx, token_idx, term). The score is the
    log-likelihood ratio of the pair against independence; 10.83 is passed by
    chance less than once in a thousand. Each sentence is one sorted list, so the
    only wide table is that of the distinct pairs.
    """
    sentences = terms.groupBy("doc_id", "sentence_idx").agg(F.array_sort(F.collect_list(F.struct("token_idx", "term"))).alias("t"))
    following = F.zip_with(F.slice("t", 1, F.size("t") - 1), F.slice("t", 2, F.size("t")), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    near = sentences.where(F.size("t") > 1).select(F.explode(following).alias("p")).where("p.b.token_idx = p.a.token_idx + 1")
    counts = written(near.groupBy(F.col("p.a.term").alias("first"), F.col("p.b.term").alias("second")).agg(F.count("*").alias("pairs")), "pairs")
    total = counts.agg(F.coalesce(F.sum("pairs"), F.lit(0))).first()[0]
    frequent = counts.where(F.col("pairs") >= least_pairs)
    firsts = counts.groupBy("first").agg(F.sum("pairs").alias("r"))
    seconds = counts.groupBy("second").agg(F.sum("pairs").alias("c"))
    n, r, c, every = F.col("pairs").cast("double"), F.col("r").cast("double"), F.col("c").cast("double"), float(total)

    def part(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)

    cells = [(n, r * c / every), (r - n, r * (every - c) / every), (c - n, (every - r) * c / every), (every - r - c + n, (every - r) * (every - c) / every)]
    score = 2 * sum((part(*cell) for cell in cells[1:]), part(*cells[0]))
    scored = frequent.join(firsts, "first").join(seconds, "second").where(n * every > r * c).select("first", "second", "pairs", score.alias("score"))
    return scored.where(F.round("score", 6) >= least_score)


def term_totals(tf: DataFrame) -> DataFrame:
    """Each term's total count over the corpus and its document frequency."""
    return tf.groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))


def top_terms(totals: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` terms in the most documents; ties by total, then term."""
    order = [F.col("df").desc(), F.col("total").desc(), F.col("term").asc()]
    top = totals.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "term", "df", "total")


def document_term_stats(terms: DataFrame) -> DataFrame:
    """Per document: tokens, surviving terms and distinct terms (0 when none)."""
    return terms.groupBy("doc_id").agg(
        F.count("token").alias("n_tokens"),
        F.count("term").alias("n_terms"),
        F.count_distinct("term").alias("n_distinct"),
    )


def lemma_coverage(lemmas: DataFrame) -> DataFrame:
    """One row: tokens, tokens found in the lexicon and their share."""
    return lemmas.agg(
        F.count("token").alias("tokens"),
        F.count_if(F.col("in_lexicon")).alias("in_lexicon"),
    ).select(
        "tokens",
        "in_lexicon",
        F.when(F.col("tokens") > 0, F.col("in_lexicon") / F.col("tokens")).alias("share"),
    )


def approx_vocabulary_size(tf: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: a HyperLogLog++ estimate of the distinct terms, and the exact
    number of term occurrences."""
    return tf.agg(
        F.approx_count_distinct("term", rsd).cast("bigint").alias("approx_terms"),
        F.coalesce(F.sum("tf"), F.lit(0)).cast("bigint").alias("occurrences"),
    )


def approx_top_terms(terms: DataFrame, share: float = 0.00075, tracked: int = 100_000) -> DataFrame:
    """(term, est_total) of the terms that make up at least ``share`` of all
    rows, from a summary of at most ``tracked`` terms.

    An estimate is off by less than 4 / ``tracked`` of the row count, so only
    terms that close to the limit may be reported or left out wrongly."""
    most = int(1.1 / share) + 1  # no more terms can have such a share
    top = F.call_function("approx_top_k", F.col("term"), F.lit(most), F.lit(tracked))
    found = terms.agg(F.count("term").alias("n"), top.alias("top")).select("n", F.inline("top"))
    return found.where(F.col("count") >= share * F.col("n")).select(F.col("item").alias("term"), F.col("count").alias("est_total"))
