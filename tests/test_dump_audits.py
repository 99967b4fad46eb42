from collections import Counter, defaultdict

import pytest

from quarry.plans import corpus
from tests import python_corpus as ref


@pytest.fixture(scope="module")
def parsed(spark, odd_tables):
    rows = spark.read.parquet(f"{odd_tables}/dump_records.parquet").collect()
    return [(r.dump_file, r.byte_offset, r.dumped_at.replace(tzinfo=None), ref.parse(r.record)) for r in rows]


def test_late_revisions_brute_force(spark, odd_tables, parsed):
    keyed = []
    for f, off, at, p in parsed:
        k = ref.keyed([(f, off, p)])
        if k:
            pid, rid, ts = k[0][:3]
            keyed.append((f, off, pid, at, ts))
    expected = Counter()
    for f, off, pid, at, ts in keyed:
        earlier = [t for (_, _, p2, a2, t) in keyed if p2 == pid and a2 < at]
        if earlier and max(earlier) > ts:
            expected[(f, off, pid, at, ts, max(earlier))] += 1
    got = Counter(tuple(r) for r in corpus.dump_late_revisions(spark, odd_tables).collect())
    assert got == expected


def test_repeated_revisions_brute_force(spark, odd_tables, parsed):
    groups = defaultdict(list)
    for f, off, at, p in parsed:
        if ref.reason(p) is not None:
            continue
        pid, rid = ref._int(p[1]), ref._int(p[2])
        if pid is None or rid is None:
            continue
        groups[(pid, rid)].append((f, p[4]))
    expected = {
        key: (len(v), len({f for f, _ in v}), len({t for _, t in v}) == 1) for key, v in groups.items() if len(v) >= 2
    }
    got = {(r.page_id, r.revision_id): (r.copies, r.n_files, r.same_text) for r in corpus.dump_repeated_revisions(spark, odd_tables).collect()}
    assert got == expected


def test_file_quality_laws_and_counts(spark, odd_tables, parsed):
    rows = {r.dump_file: r for r in corpus.dump_file_quality(spark, odd_tables).collect()}
    per_file = Counter(f for f, _, _, _ in parsed)
    valid = Counter(f for f, _, _, p in parsed if ref.reason(p) is None)
    late = Counter(r.dump_file for r in corpus.dump_late_revisions(spark, odd_tables).collect())
    assert set(rows) == set(per_file)
    for f, r in rows.items():
        assert r.records == per_file[f] == r.valid + r.rejected
        assert r.valid == valid[f] and r.late == late[f] <= r.valid
        assert r.dumped_at == max(at for g, _, at, _ in parsed if g == f)


def test_corpus_laws(spark, odd_tables):
    totals = corpus.corpus_term_totals(spark, odd_tables).collect()
    occurrences = corpus.corpus_stop_word_filter(spark, odd_tables).count()
    assert sum(r.total for r in totals) == occurrences
    assert all(1 <= r.df <= r.total for r in totals)
    n_docs = corpus.dump_latest_pages(spark, odd_tables).count()
    assert all(r.df <= n_docs for r in totals)
    top = corpus.corpus_top_terms(spark, odd_tables).collect()
    ranked = sorted(totals, key=lambda r: (-r.df, -r.total, r.term))[:100]
    assert [(r.term, r.df, r.total) for r in top] == [(r.term, r.df, r.total) for r in ranked]
    stats = corpus.document_term_stats(spark, odd_tables).collect()
    assert len(stats) == n_docs and all(r.n_distinct <= r.n_terms <= r.n_tokens for r in stats)
    approx = corpus.corpus_approx_vocabulary_size(spark, odd_tables).first()
    assert approx.occurrences == occurrences
    assert abs(approx.approx_terms - len(totals)) <= 0.05 * len(totals)
    heavy = {r.term: r.est_total for r in corpus.corpus_approx_top_terms(spark, odd_tables).collect()}
    exact = {r.term: r.total for r in totals}
    for term, est in heavy.items():
        assert abs(est - exact[term]) <= 0.0001 * occurrences and exact[term] >= 0.0005 * occurrences
    assert all(t in heavy for t, n in exact.items() if n >= 0.001 * occurrences)


def test_glance_takes_first_distinct_records(spark, odd_tables, parsed):
    got = corpus.corpus_term_glance(spark, odd_tables).collect()
    valid = sorted({(f, off) for f, off, _, p in parsed if ref.keyed([(f, off, p)])})
    assert sorted((r.dump_file, r.byte_offset) for r in got) == valid[:30]
    lexicon = {r.form: r.lemma for r in spark.read.parquet(f"{odd_tables}/lemma_lexicon.parquet").collect()}
    stop = {r.word for r in spark.read.parquet(f"{odd_tables}/stop_words.parquet").collect()}
    texts = {(f, off): p[4] for f, off, _, p in parsed}
    for r in got:
        expected = Counter(t for _, _, t in ref.doc_terms(texts[(r.dump_file, r.byte_offset)], lexicon, stop))
        assert r.term_counts == dict(expected)
