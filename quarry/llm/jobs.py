"""Whole-table jobs of this package: each takes a session and a folder of
parquet tables and returns a compact result, one row per input record."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, centroids, chat, conversation_repair, decontamination, embeddings, near_duplicates, packing, personal_data, secret_scan, sharding, toxicity, urls
from quarry.llm.staging import stage
from quarry.sources.tables import table_path

URL_RULES = [
    urls.Rule("org/", "allow"),
    urls.Rule("example.org/es/", "block"),
    urls.Rule("example.org/en/1", "block"),
    urls.Rule("com/fr/", "allow"),
    urls.Rule("com/de/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _unsigned_crc32(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place and checksum of every document in 40 shards of near-equal bytes."""
    placed = sharding.shard_by_bytes(_table(spark, tables_dir, "documents"), shards=40)
    return placed.select(
        "doc_id",
        sharding.row_bytes(F.col("text")).alias("size"),
        _unsigned_crc32(F.col("text")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Digests of every formatted conversation, read back from its output."""
    formatted = chat.format_conversations(turns)
    read_back = formatted.withColumns({"_turns": chat.read_turns(F.col("formatted")), "_loss": chat.loss_text(F.col("segments"))})
    said = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("_loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def judged_urls(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """Verdict on every page's URL, by rule or by the fitted classifier."""
    model = urls.fit_url_classifier(labelled)
    judged = urls.judge_urls(pages.select("page_id", "url"), URL_RULES, model)
    return judged.select("page_id", "host", "path", "rule", "verdict", "unwanted_score")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every tokenised document, with its place in a sequence.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; by default the folder that
    the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        packed = packing.pack_documents(_table(spark, tables_dir, "documents"), file.read())
    return packed.select("doc_id", "start", "length", F.crc32("token_bytes").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _joined_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _span_digest(spans: Column, kinds: list[str]) -> dict[str, Column]:
    """Counts of the base kinds, a hash of their spans, and all spans as text."""
    found = spans["kind"]
    counts = {f"n_{k}": (F.size(found) - F.size(F.array_remove(found, k))).cast("long") for k in kinds}
    base = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return counts | {"base_sha256": F.sha2(_joined_spans(base).cast("binary"), 256), "spans": _joined_spans(spans)}


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans."""
    docs = _table(spark, tables_dir, "documents")
    found = docs.select("doc_id", secret_scan.secret_spans(F.col("text")).alias("_spans"))
    digest = _span_digest(F.col("_spans"), [r.kind for r in secret_scan.BASE_RULES])
    return found.select("doc_id", *[c.alias(name) for name, c in digest.items()])


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which one to keep."""
    classes = near_duplicates.near_duplicate_classes(_table(spark, tables_dir, "documents"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share found."""
    return decontamination.contained_items(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


TOXIC_FROM = 0.3


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out of training."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, and which one to keep."""
    classes = embeddings.embedding_classes(_table(spark, tables_dir, "embeddings"))
    return classes.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    docs = _table(spark, tables_dir, "documents")
    tagger = personal_data.fit_tagger(docs)
    found = docs.select("doc_id", personal_data.personal_spans(F.col("text"), tagger).alias("_spans"))
    return found.select("doc_id", *[c.alias(name) for name, c in _span_digest(F.col("_spans"), list(personal_data.KINDS)).items()])


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every 64-wide embedding after ten rounds from 8 drawn vectors."""
    vectors = centroids.scaled_vectors(_table(spark, tables_dir, "embeddings"), width=64)
    draw = F.sha2(F.concat(F.lit("3:"), F.col("id").cast("string")).cast("binary"), 256)
    clusters, final = centroids.cluster_vectors(vectors, draw, k=8, rounds=10, width=64)
    placed = stage(clusters, "placed")
    sums = [int(r.distance) for r in placed.agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("distance")).collect() if r.distance is not None]
    by_cluster = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    hashes = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(final)]
    described = spark.createDataFrame(hashes, "cluster int, centroid_sha256 string").join(by_cluster, "cluster")
    return placed.join(F.broadcast(described), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", F.lit(sum(sums)).cast("long").alias("inertia"), "centroid_sha256"
    )


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of what they decode to.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``; by default the folder that
    the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        bpe = byte_bpe.ByteBpe(byte_bpe.parse_ranks(file.read()))
    encoded = _table(spark, tables_dir, "documents").select("doc_id", byte_bpe.encode_text(F.col("text"), bpe).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids(F.col("ids"), bpe), 256).alias("decoded_sha256"),
    )


def _repair_digests(edits: DataFrame) -> DataFrame:
    """Cost, edit letters and text hash of every repaired conversation.

    A task reads its conversations edit by edit and holds no texts."""
    conv = edits.schema["conv_id"]
    names = ["conv_id", "cost", "audit", "repaired_sha256"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        done = []
        for conv_id, found in groupby(rows, key=lambda row: row[0]):
            cost, letters, text, between = 0, [], hashlib.sha256(), b""
            for _, edit, role, said, price in found:
                cost += price
                letters.append(edit)
                if edit != "D":
                    text.update(between + f"{role}:{said}".encode())
                    between = b"\n"
            done.append((conv_id, cost, "".join(letters), text.hexdigest()))
            if len(done) == 1000:
                yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done])
                done = []
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done])

    ordered = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "nth").select("conv_id", "edit", "role", "text", "cost")
    return ordered.mapInArrow(digest, f"conv_id {conv.dataType.simpleString()}, cost long, audit string, repaired_sha256 string")


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults of every conversation and a digest of its cheapest repair.

    ``conversations`` lists the conv_ids to report; those without turns have no
    faults and an empty repair."""
    marked = conversation_repair.mark_turns(turns)
    plan = stage(conversation_repair.plan_repairs(marked), "repairs")
    digests = _repair_digests(conversation_repair.apply_repairs(marked, plan))
    # Grouped, not joined, as a conv_id may be null.
    parts = conversations.select("conv_id").unionByName(conversation_repair.count_faults(marked), True).unionByName(digests, True)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return parts.groupBy("conv_id").agg(
        *[F.coalesce(F.max(name), F.lit(0)).cast("long").alias(name) for name in counts],
        F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )
