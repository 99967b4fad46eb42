"""Search, collocations and page history against plain Python."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.operators import pages
from quarry.operators.text import collocations
from quarry.plans import corpus


def plain_search(tf, n_docs, queries):
    """Scores every document. ``tf``: (doc, term) -> count; ``queries``: name -> terms."""
    df, length = Counter(term for _, term in tf), Counter()
    for (doc, _), n in tf.items():
        length[doc] += n
    mean = sum(length.values()) / n_docs if n_docs else 0
    by_term = defaultdict(list)
    for (doc, term), n in tf.items():
        rarity = math.log(1 + (n_docs - df[term] + 0.5) / (df[term] + 0.5))
        by_term[term].append((doc, rarity * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * length[doc] / mean))))
    answers = {}
    for query, terms in queries.items():
        scores = Counter()
        for term in terms:
            for doc, impact in by_term[term]:
                scores[doc] += impact
        best = sorted(scores.items(), key=lambda s: (-round(s[1], 9), s[0]))[:10]
        answers |= {(query, rank): (doc, pytest.approx(score, abs=1e-8)) for rank, (doc, score) in enumerate(best, start=1)}
    return answers


def answers_of(rows):
    return {(r.query, r.rank): (r.doc_id, r.score) for r in rows}


def test_every_title_finds_its_ten_best_pages(spark, tables):
    tf = {(r.doc_id, r.term): r.tf for r in corpus.term_frequency(spark, tables).collect()}
    titles = {r.doc_id: r.title for r in corpus.latest_documents(spark, tables).collect()}
    asked = spark.createDataFrame([(t, t) for t in set(titles.values())], "doc_id string, text string")
    queries = defaultdict(set)
    for r in corpus.text.corpus_terms(asked, corpus._lexicon(spark, tables), corpus._stop(spark, tables), False).where("term IS NOT NULL").collect():
        queries[r.doc_id].add(r.term)
    rows = corpus.corpus_search_job(spark, tables).collect()
    assert answers_of(rows) == plain_search(tf, len(titles), queries) and all(r.title == titles[r.doc_id] for r in rows)


def plain_collocations(terms):
    place = {(doc, sentence, token): term for doc, sentence, token, term in terms}
    pairs = Counter((term, place[doc, s, t + 1]) for (doc, s, t), term in place.items() if (doc, s, t + 1) in place)
    firsts, seconds, every = Counter(), Counter(), sum(pairs.values())
    for (a, b), n in pairs.items():
        firsts[a] += n
        seconds[b] += n
    found = {}
    for (a, b), n in pairs.items():
        r, c = firsts[a], seconds[b]
        cells = [(n, r * c), (r - n, r * (every - c)), (c - n, (every - r) * c), (every - r - c + n, (every - r) * (every - c))]
        score = 2 * sum(o * math.log(o * every / e) for o, e in cells if o)
        if n >= 5 and n * every > r * c and round(score, 6) >= 10.83:
            found[a, b] = (n, pytest.approx(score, rel=1e-9, abs=1e-6))
    return found


def test_collocations(spark, tables):
    terms = [tuple(r) for r in corpus.corpus_stop_word_filter(spark, tables).collect()]
    assert {(r.first, r.second): (r.pairs, r.score) for r in corpus.corpus_collocations(spark, tables).collect()} == plain_collocations(terms)
    # A made-up text in which one phrase comes again and again.
    names = [(1, i, t, word) for i in range(30) for t, word in enumerate(["new", "york", f"w{i}", f"v{i % 3}"])] + [(1, 99, 0, "alone")]
    table = spark.createDataFrame(names, "doc_id long, sentence_idx int, token_idx int, term string")
    found = {(r.first, r.second): (r.pairs, r.score) for r in collocations(table).collect()}
    assert found == plain_collocations(names) and ("new", "york") in found
    assert collocations(table.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["odd_tables", "tables"])
def test_page_history_gives_the_page_table_of_any_time(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    history = corpus.dump_page_history(spark, tables_dir)
    valid = pages.filter_valid_pages(pages.extract_pages(corpus._records(spark, tables_dir), keep=("dump_file", "byte_offset", "dumped_at"))).cache()
    times = sorted(r.dumped_at for r in valid.select("dumped_at").distinct().collect())
    for time in (times[0], times[len(times) // 2], times[-1]):
        then = pages.latest_pages(valid.where(F.col("dumped_at") <= F.lit(time))).select(*pages.PAGE_COLUMNS)
        assert Counter(pages.pages_at(history, F.lit(time)).collect()) == Counter(then.collect())
    periods = defaultdict(list)
    for r in history.collect():
        periods[r.doc_id].append(r)
    for rows in periods.values():
        rows.sort(key=lambda r: r.valid_from)
        assert [r.valid_to for r in rows] == [r.valid_from for r in rows[1:]] + [None]
        assert all((a.dump_file, a.byte_offset) != (b.dump_file, b.byte_offset) for a, b in zip(rows, rows[1:]))
