"""Byte-level BPE against the tiktoken library, and as an exact round trip."""

import os

import pytest
import tiktoken
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, jobs


@pytest.fixture(scope="module")
def tokens():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        return byte_bpe.parse_ranks(file.read())


@pytest.fixture(scope="module")
def bpe(tokens):
    return byte_bpe.ByteBpe(tokens)


@pytest.fixture(scope="module")
def library(tokens):
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def test_odd_texts_match_the_library_and_come_back(spark, bpe, library):
    # Made-up texts: null, empty, white space, long runs without a break, several scripts, repeated rows.
    texts = [None, "", " ", "\n\n  x", "It's they'll", "1" * 200_000, "ab" * 50_000, "  \x00\x1c\x85 ", "naïve 数据 🙂🙂 <|endoftext|>", "It's they'll"]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(2)
    encoded = rows.select("doc_id", byte_bpe.encode_text(F.col("text"), bpe).alias("ids"))
    found = encoded.select("doc_id", "ids", byte_bpe.decode_ids(F.col("ids"), bpe).alias("bytes")).orderBy("doc_id").collect()
    assert [r.ids for r in found] == [library.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.bytes) for r in found] == [(t or "").encode() for t in texts]


def test_a_chunk_may_end_inside_a_text(bpe, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_PARTS_AT_ONCE", 7)
    texts = ["one two three four five six seven eight nine", "", "ten eleven", None]
    assert bpe.encoder()(byte_bpe.pa.array(texts)).to_pylist() == [library.encode_ordinary(t or "") for t in texts]


def test_perfect_hash_gives_every_key_its_own_slot(tokens):
    table = byte_bpe.PerfectHash(tokens)
    assert table.find(byte_bpe.pa.array(tokens, byte_bpe.pa.binary())).tolist() == list(range(len(tokens)))
    assert table.find(byte_bpe.pa.array([b"no such token", b"", b"x" * 1000])).tolist() == [-1, -1, -1]


def test_document_digests(spark, odd_tables, library):
    found = {r.doc_id: r for r in jobs.encoded_documents(spark, odd_tables).collect()}
    docs = spark.read.parquet(f"{odd_tables}/documents.parquet").select("doc_id", "text").collect()
    assert len(found) == len({d.doc_id for d in docs})
    for doc in docs:
        ids, digest = library.encode_ordinary(doc.text or ""), found[doc.doc_id]
        assert digest.n_tokens == len(ids)
        assert digest.ids_sha256 == jobs.hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert digest.decoded_sha256 == jobs.hashlib.sha256((doc.text or "").encode()).hexdigest()


def test_empty_table(spark, bpe):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert none.select(byte_bpe.encode_text(F.col("text"), bpe)).collect() == []
