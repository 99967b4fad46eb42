from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators import pages
from tests import python_corpus as ref

# Made-up page records for the tests.
GOOD = """  <page>
    <title>Cats</title><ns>0</ns><id>1</id>
    <revision>
      <id>10</id><timestamp>2020-01-01T00:00:00Z</timestamp>
      <contributor><id>7</id></contributor>
      <text xml:space="preserve"> a &amp; [[b]] </text>
    </revision>
  </page>"""
EMPTY_TEXT = "<page><title>E</title><id>2</id><revision><id>20</id><timestamp>2020-01-02T00:00:00Z</timestamp><text bytes=\"0\" /></revision></page>"
NO_TIME = "<page><title>T</title><id>3</id><revision><id>30</id><text>x</text></revision></page>"
BARE_AMP = "<page><title>A & B</title><id>4</id><revision><id>40</id><timestamp>2020-01-01T00:00:00Z</timestamp><text>x</text></revision></page>"
MISMATCH = "<page><title>M</title><id>5</id><revision><id>50</id></timestamp></revision></page>"
TWO_REVS = (
    "<page><title>  Padded </title><id> 6 </id>"
    "<revision><id>60</id><timestamp>2020-01-01T00:00:00Z</timestamp><text>old</text></revision>"
    "<revision><id>61</id><timestamp>2020-02-01T00:00:00Z</timestamp><text>  new</text></revision></page>"
)
NO_REVISION = "<page><title>N</title><id>7</id></page>"
CATEGORY = "<page><title>Category:Cats</title><id>8</id><revision><id>80</id><timestamp>2021-01-01T00:00:00Z</timestamp><text>#REDIRECT [[Cats]]</text></revision></page>"
NO_TITLE = "<page><id>9</id><revision><id>90</id><timestamp>2021-01-01T00:00:00Z</timestamp><text>t</text></revision></page>"


@pytest.fixture(scope="module")
def made_up(spark):
    recs = [GOOD, EMPTY_TEXT, NO_TIME, BARE_AMP, MISMATCH, TWO_REVS, NO_REVISION, CATEGORY, NO_TITLE, GOOD]
    return spark.createDataFrame([("f", i, r) for i, r in enumerate(recs)], "dump_file STRING, byte_offset BIGINT, record STRING")


def test_extract_pages_cases(made_up):
    rows = {r["byte_offset"]: r for r in pages.extract_pages(made_up).collect()}
    assert rows[0]["title"] == "Cats" and rows[0]["page_id"] == "1"
    assert rows[0]["revision_id"] == "10", "the contributor's id must not be used"
    assert rows[0]["text"] == " a & [[b]] "
    assert rows[1]["text"] == ""
    assert rows[2]["rev_timestamp"] is None and rows[2]["text"] == "x"
    assert rows[3]["is_corrupt"] and rows[3]["title"] is None and rows[3]["text"] is None
    assert rows[4]["is_corrupt"]
    assert rows[5]["title"] == "  Padded " and rows[5]["page_id"] == " 6 "
    assert rows[5]["revision_id"] == "61" and rows[5]["text"] == "  new"
    assert rows[6]["revision_id"] is None and rows[6]["text"] is None and not rows[6]["is_corrupt"]
    assert rows[9]["text"] == rows[0]["text"], "repeated rows give repeated output"
    assert len(rows) == 10


def test_reasons_and_validity(made_up):
    rejected = {r["byte_offset"]: r["reason"] for r in pages.reject_records(made_up).collect()}
    assert rejected == {
        2: "missing_timestamp",
        3: "malformed",
        4: "malformed",
        6: "missing_revision_id",
        8: "missing_title",
    }
    valid = sorted(r["byte_offset"] for r in pages.filter_valid_pages(pages.extract_pages(made_up)).collect())
    assert valid == [0, 1, 5, 7, 9]


def test_latest_pages_handles_ids_and_padding(made_up):
    latest = {r["doc_id"]: r for r in pages.latest_pages(pages.filter_valid_pages(pages.extract_pages(made_up))).collect()}
    assert set(latest) == {1, 2, 6, 8}
    assert latest[6]["title"] == "  Padded " and latest[6]["revision_id"] == 61
    assert latest[1]["byte_offset"] == 0, "equal winners resolve to the smaller offset"


def test_latest_pages_never_takes_an_older_revision(spark):
    def rec(rev, ts, text):
        return f"<page><title>P</title><id>1</id><revision><id>{rev}</id><timestamp>{ts}</timestamp><text>{text}</text></revision></page>"

    rows = [
        ("b-dump", 5, rec(3, "2020-03-01T00:00:00Z", "newest")),
        ("c-dump", 1, rec(2, "2020-02-01T00:00:00Z", "late older")),
        ("a-dump", 9, rec(4, "2020-03-01T00:00:00Z", "same time, larger id")),
        ("a-dump", 2, rec(4, "2020-03-01T00:00:00Z", "same again, smaller offset")),
        ("a-dump", 3, rec(5, "2020-03-01T00:00:00", "bad time")),
        ("a-dump", 4, rec("x5", "2020-04-01T00:00:00Z", "bad id")),
    ]
    df = spark.createDataFrame(rows, "dump_file STRING, byte_offset BIGINT, record STRING")
    (row,) = pages.latest_pages(pages.filter_valid_pages(pages.extract_pages(df))).collect()
    assert row["text"] == "same again, smaller offset"


def test_pages_match_elementtree_on_odd_table(spark, odd_tables):
    records = spark.read.parquet(f"{odd_tables}/dump_records.parquet")
    raw = records.select("dump_file", "byte_offset", "record").collect()
    expected = Counter((r[0], r[1]) + ref.parse(r[2]) for r in raw)
    got = Counter(tuple(r) for r in pages.extract_pages(records).collect())
    assert got == expected

    parsed = [(r[0], r[1], ref.parse(r[2])) for r in raw]
    latest = ref.latest(parsed)
    got_latest = {r["doc_id"]: r for r in pages.latest_pages(pages.filter_valid_pages(pages.extract_pages(records))).collect()}
    assert set(got_latest) == set(latest)
    for pid, r in latest.items():
        g = got_latest[pid]
        assert (g["revision_id"], g["title"], g["text"], g["dump_file"], g["byte_offset"]) == (r[1], r[3], r[4], r[5], r[6])
