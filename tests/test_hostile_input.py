"""Rows that must not stop a job: very long tokens and lines, and broken XML."""

from pyspark.sql import functions as F

from quarry.functions.fields import split_fields
from quarry.operators.pages import extract_pages
from quarry.operators.text import tokenize_corpus


def test_long_hyphen_chain_is_one_token(spark):
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.concat(F.repeat(F.lit("ab-"), 100_000), F.lit("ab")).alias("text"))
    assert [len(r.token) for r in tokenize_corpus(docs).collect()] == [300_002]


def test_line_of_a_million_inner_commas(spark):
    line = F.concat(F.repeat(F.lit(","), 1_000_000), F.lit("x,,\r"))
    assert spark.range(1).select(F.size(split_fields(line))).first()[0] == 1_000_001


def test_content_after_the_root_element_is_corrupt(spark):
    page = "<page><title>a</title><id>1</id></page>"
    rows = [page, page + " \n<!-- x -->", page + "junk<", page + "<page></page>"]
    records = spark.createDataFrame([("f", i, r) for i, r in enumerate(rows)], "dump_file string, byte_offset long, record string")
    assert [r.is_corrupt for r in extract_pages(records).orderBy("byte_offset").collect()] == [False, False, True, True]
