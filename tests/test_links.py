"""Links, redirects and ranks against plain Python."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import links
from quarry.plans import corpus
from quarry.plans import links as jobs


def name_of(text):
    text = text.replace("_", " ").strip(" ")
    return text[:1].upper() + text[1:]


def named(text):
    found = re.findall(r"\[\[([^\[\]|\n]+)(?:\||\]\])", text)
    return [name for link in found if (name := name_of(link.split("#")[0]))]


def plain_links(pages):
    """``pages``: doc_id -> (title, text)."""
    owner = {}
    for doc in sorted(pages, reverse=True):
        owner[name_of(pages[doc][0])] = doc
    return {(doc, name, n, owner.get(name)) for doc, (_, text) in pages.items() for name, n in Counter(named(text)).items()}, owner


def plain_redirects(pages, owner):
    ahead = {doc: owner.get(next(iter(named(text)), None)) for doc, (_, text) in pages.items() if text.lstrip(" \n")[:9].upper() == "#REDIRECT"}
    found = {}
    for doc in ahead:
        at, seen = doc, []
        while at in ahead and at not in seen:
            seen.append(at)
            at = ahead[at]
        found[doc] = ("missing", None, None) if at is None else ("loop", None, None) if at in ahead else ("found", at, len(seen))
    return found


def plain_ranks(pages, found, redirects):
    own = sorted(set(pages) - set(redirects))
    place = {doc: i for i, doc in enumerate(own)}
    pairs = {(doc, redirects[to][1] if to in redirects else to) for doc, _, _, to in found if doc in place}
    matrix = np.zeros((len(own), len(own)))
    for source, target in pairs:
        if target is not None and source != target:
            matrix[place[target], place[source]] = 1
    out, into = matrix.sum(axis=0), matrix.sum(axis=1)
    steps = np.where(out > 0, matrix / np.maximum(out, 1), 1 / len(own))
    rank = np.linalg.solve(np.eye(len(own)) - 0.85 * steps, np.full(len(own), 0.15 / len(own)))
    return {doc: (into[i], out[i], rank[i]) for doc, i in place.items()}


@pytest.mark.parametrize("folder", ["odd_tables", "tables"])
def test_jobs_equal_plain_python(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    pages = {r.doc_id: (r.title, r.text) for r in corpus.latest_documents(spark, tables_dir).collect()}
    found, owner = plain_links(pages)
    assert Counter(map(tuple, jobs.page_links(spark, tables_dir).collect())) == Counter(found)
    redirects = plain_redirects(pages, owner)
    assert {r[0]: tuple(r)[1:] for r in jobs.page_redirect_targets(spark, tables_dir).collect()} == redirects
    ranks = plain_ranks(pages, found, redirects)
    rows = jobs.page_rank_job(spark, tables_dir).collect()
    assert len(rows) == len(ranks) and abs(sum(r.rank for r in rows) - 1) < 1e-6
    for r in rows:
        into, out, rank = ranks[r.doc_id]
        assert (r.title, r.in_pages, r.out_pages) == (pages[r.doc_id][0], into, out)
        assert r.rank == pytest.approx(rank, rel=1e-6)


def test_long_chains_loops_and_odd_names(spark):
    # Made-up pages: a chain of 100 redirects, a loop with a way into it, and odd spellings.
    pages = {i: (f"step {i}", f" \n#Redirect [[Step_{i + 1}#part|label]]") for i in range(100)}
    pages |= {100: ("Step 100", "the end, see [[ ]] [[#top]] [[_step 3 ]] [[no|such]] [[a[b]] [[no]]")}
    pages |= {200: ("A", "#REDIRECT [[b]]"), 201: ("B", "#redirect [[C]]"), 202: ("C", "#REDIRECT [[B]]"), 203: ("D", "#REDIRECT nothing"), 204: ("E", "#REDIRECT [[D]]")}
    pages |= {205: ("éa", ""), 206: ("Éa", "[[éa]] [[Éa]]"), 207: ("F", "#REDIRECT [[F]]")}
    table = spark.createDataFrame([(i, *page) for i, page in pages.items()], "doc_id long, title string, text string")
    found, owner = plain_links(pages)
    assert set(map(tuple, links.page_links(table).collect())) == found
    targets = {r[0]: tuple(r)[1:] for r in links.redirect_targets(table).collect()}
    assert targets == plain_redirects(pages, owner)
    assert targets[0] == ("found", 100, 100) and targets[200][0] == targets[207][0] == "loop" and targets[204][0] == "missing"


def test_ranks_with_a_hot_page_and_without_pages(spark):
    pages = spark.range(300).select(F.col("id").alias("doc_id"))
    pairs = [(i, 0) for i in range(1, 200)] + [(0, 1), (1, 2), (2, 1)]
    rows = links.page_ranks(pages, spark.createDataFrame(pairs, "source long, target long")).collect()
    want = plain_ranks({i: ("", "") for i in range(300)}, [(a, "", 1, b) for a, b in pairs], {})
    assert {r.doc_id: (r.in_pages, r.out_pages) for r in rows} == {i: w[:2] for i, w in want.items()}
    assert all(r.rank == pytest.approx(want[r.doc_id][2], rel=1e-6) for r in rows)
    assert links.page_ranks(pages.limit(0), spark.createDataFrame([], "source long, target long")).collect() == []
