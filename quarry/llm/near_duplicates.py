"""Near-duplicate documents by an inverted join on MinHash coordinates.

Texts with equal shingle sets are one node. Each node is posted under every
(coordinate, value) pair of its signature. Two sets of the wanted similarity
collide in at least ``least_matches`` coordinates, but for a chance of about
one in a million, so a node may skip its ``least_matches - 1`` longest posting
lists: a partner must show up in one of the others. Most texts have so many
lists of their own that nothing is left to merge.

In each list all nodes are first compared with a leader drawn for that list, so
a node in many lists meets many leaders, and a large group of near copies costs
one comparison for each posting, not one for each pair. What is linked by then
needs no more comparisons: in the end only the nodes outside a list's largest
component are compared with the whole list, in blocks. Only pairs whose
signatures agree in ``least_matches`` coordinates go on to the full shingle sets,
which confirm every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.shingles import mix, shingle_sets
from quarry.llm.staging import stage

COORDINATES = 64
LEAST_MATCHES = 32
LEADER_ROUNDS = 2
BLOCK = 1024
FILTER_BITS = 1 << 23
SIMILARITY_PERCENT = 75
_ROWS_OUT = 1000  # rows whose shingle sets are held at a time
_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def _signature(shingles: np.ndarray) -> np.ndarray:
    low = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):  # bounds the memory for long texts
        np.minimum(low, (shingles[at : at + 4096, None] * _FACTORS).min(axis=0), out=low)
    return (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets) and ``signature``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, signatures = [], [], []
            for shingles in shingle_sets(batch["text"]):
                counts.append(len(shingles))
                keys.append(int(mix(shingles + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)))
                signatures.append(_signature(shingles))
            flat = np.concatenate(signatures) if signatures else np.zeros(0, dtype=np.int32)
            offsets = np.arange(len(counts) + 1, dtype=np.int32) * COORDINATES
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(keys, pa.int64()), pa.ListArray.from_arrays(offsets, flat)],
                ["doc_id", "n_shingles", "set_key", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, n_shingles long, set_key long, signature array<int>")


def _short_postings(nodes: DataFrame, least_matches: int) -> DataFrame:
    """Posting lists (key, node) in which a partner can first show up."""
    postings = nodes.select("node", F.posexplode("signature").alias("at", "value")).select(
        "node", (F.shiftleft(F.col("at").cast("long"), 32) + F.col("value")).alias("key")
    )
    lengths = postings.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
    shared = postings.join(lengths, "key").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("length", "key"))).alias("lists"))
    kept = F.size("lists") - (least_matches - 1)
    return shared.where(kept > 0).select("node", F.explode(F.slice("lists", 1, kept)).alias("list")).select("list.key", "node")


def _distinct_lists(lists: DataFrame) -> DataFrame:
    """One of each group of lists that hold the same nodes."""
    alike = lists.groupBy("key").agg(F.count("*").alias("length"), F.bit_xor(F.xxhash64("node")).alias("mark"), F.min("node").alias("low"), F.max("node").alias("high"))
    chosen = alike.where("low < high").groupBy("length", "mark", "low", "high").agg(F.min("key").alias("key")).select("key", "length")
    return lists.join(chosen, "key")


def _id_filter(nodes: DataFrame) -> np.ndarray:
    """A bit array of fixed size with a bit set for every node's hash."""
    bit = F.pmod(F.xxhash64("node"), F.lit(FILTER_BITS))
    set_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(bit, F.lit(64)).cast("int"))
    words = nodes.groupBy(F.floor(bit / 64).alias("word")).agg(F.bit_or(set_bit).alias("bits"))
    found = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    for word, bits in words.collect():
        found[word] = bits
    return np.unpackbits(found.view(np.uint8), bitorder="little").astype(bool)


def _shingle_table(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Full shingle sets of the documents whose id is in ``nodes`` (node).

    A bit array drops most other documents where they are read, so that few
    sets and no texts are shuffled; the join then decides.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(np.packbits(_id_filter(nodes)))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shipped.value).astype(bool)
        for whole in batches:
            for at in range(0, len(whole), _ROWS_OUT):
                batch = whole.slice(at, _ROWS_OUT)
                batch = batch.filter(pa.array(wanted[batch["bit"].to_numpy()]))
                sets = list(shingle_sets(batch["text"]))
                offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                flat = np.concatenate(sets).view(np.int64) if sets else np.zeros(0, dtype=np.int64)
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(offsets, flat)], ["node", "shingles"])

    doc_id = F.col("doc_id").cast("long")
    read = docs.select(doc_id.alias("doc_id"), "text", F.pmod(F.xxhash64(doc_id), F.lit(FILTER_BITS)).alias("bit"))
    return read.mapInArrow(collect, "node long, shingles array<long>").join(nodes, "node", "left_semi")


def _linked(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int, least_matches: int) -> DataFrame:
    """The pairs (a, b) whose signatures agree in ``least_matches`` coordinates
    and whose full sets are similar enough."""
    signed = pairs.join(nodes.select(F.col("node").alias("a"), F.col("signature").alias("of_a")), "a")
    signed = signed.join(nodes.select(F.col("node").alias("b"), F.col("signature").alias("of_b")), "b")
    matches = F.size(F.filter(F.zip_with("of_a", "of_b", lambda x, y: x == y), lambda same: same))
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    similar = 100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)
    return signed.where(matches >= least_matches).select("a", "b").join(left, "a").join(right, "b").where(similar).select("a", "b")


def _open_lists(lists: DataFrame, components: DataFrame | None) -> DataFrame:
    """Posting lists that still hold several components, with each node's own."""
    placed = lists.withColumn("component", F.col("node"))
    if components is not None:
        placed = lists.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    return placed.join(several, "key")


def _leader_pairs(lists: DataFrame, components: DataFrame | None, draw: int) -> DataFrame:
    """Each list's leader with the list's nodes of other components.

    Both sides are written before they are joined, so that a long list is
    pre-aggregated in many tasks and its join can be split.
    """
    open_lists = stage(_open_lists(lists, components), "open-lists")
    leaders = stage(
        open_lists.groupBy("key").agg(F.min(F.struct(F.xxhash64("node", "key", F.lit(draw)).alias("order"), "node", "component")).alias("leader")), "leaders"
    )
    pairs = open_lists.join(leaders, "key").where("component <> leader.component")
    return pairs.select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b")).distinct()


def _remaining_links(lists: DataFrame, components: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int, least_matches: int) -> DataFrame:
    """Links between components of one list that no leader has shown.

    The nodes outside the list's largest component are compared with all its
    nodes, ``BLOCK`` against ``BLOCK``: first by signature, then those with a
    match by their full sets. Lists of two were settled by a leader.
    """
    open_lists = stage(_open_lists(lists.where("length > 2"), components), "open-lists")
    sizes = open_lists.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("all"), F.max("n").alias("most"))
    placed = open_lists.join(largest, "key").join(nodes.select("node", "signature"), "node")
    all_blocks, other_blocks = F.ceil(F.col("all") / BLOCK), F.ceil((F.col("all") - F.col("most")) / BLOCK)

    def own(blocks: Column) -> Column:
        return F.pmod(F.xxhash64("node"), blocks)

    def every(blocks: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))

    columns = ["key", "node", "component", "signature"]
    others = placed.where("component <> largest").select(*columns, F.lit(True).alias("other"), own(other_blocks).alias("row"), every(all_blocks).alias("column"))
    whole = placed.select(*columns, F.lit(False).alias("other"), every(other_blocks).alias("row"), own(all_blocks).alias("column"))

    def sift(block: pd.DataFrame) -> pd.DataFrame:
        """The nodes of a block whose signature matches one of another component."""
        rows, columns = block[block["other"]], block[~block["other"]]
        matched, found = np.zeros(len(columns), dtype=bool), np.zeros(len(rows), dtype=bool)
        if len(rows) and len(columns):
            signatures, components = np.stack(columns["signature"].to_list()), columns["component"].to_numpy()
            for i, (component, signature) in enumerate(zip(rows["component"], rows["signature"])):
                alike = ((signatures == signature).sum(axis=1) >= least_matches) & (components != component)
                matched |= alike
                found[i] = alike.any()
        return pd.concat([rows[found], columns[matched]]).drop(columns="signature")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        rows, columns = block[block["other"]], block[~block["other"]]
        if rows.empty or columns.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        sizes = columns["shingles"].map(len).to_numpy()
        distinct, places = np.unique(np.concatenate(columns["shingles"].to_list()), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        nodes, components = columns["node"].to_numpy(), columns["component"].to_numpy()
        links = []
        for node, component, shingles in zip(rows["node"], rows["component"], rows["shingles"]):
            both = np.add.reduceat(np.isin(distinct, shingles, assume_unique=True)[places], starts, dtype=np.int64)
            similar = (100 * both >= percent * (sizes + len(shingles) - both)) & (components != component)
            _, first = np.unique(components[similar], return_index=True)  # one link to each component is enough
            links += [(node, other) for other in nodes[similar][first]]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    blocks = ["key", "row", "column"]
    sifted = others.unionByName(whole).groupBy(*blocks).applyInPandas(sift, "key long, node long, component long, other boolean, row long, column long")
    return stage(sifted, "matches").join(sets, "node").groupBy(*blocks).applyInPandas(compare, "a long, b long")


def near_duplicate_classes(docs: DataFrame, percent: int = SIMILARITY_PERCENT, least_matches: int = LEAST_MATCHES) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Documents are linked when 100 * shared shingles >= ``percent`` * all
    shingles of both; ``component_id`` is the smallest doc_id that links reach.
    Null texts and texts without words have no shingles and are linked with
    nothing. Rows that share an id count as one document. Only doc_id and text
    are read; an empty table gives an empty result.
    """
    sketches = stage(sketch_documents(docs), "sketches")
    groups = stage(
        sketches.where("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("node"), F.min_by("signature", "doc_id").alias("signature")),
        "nodes",
    )
    postings = stage(_short_postings(groups.select("node", "signature"), least_matches), "postings")
    lists = stage(_distinct_lists(postings), "lists")
    sets = stage(_shingle_table(docs, lists.select("node").distinct()), "shingle-sets")

    links = components = None
    for draw in range(LEADER_ROUNDS + 1):
        if draw < LEADER_ROUNDS:
            found = _linked(_leader_pairs(lists, components, draw), groups, sets, percent, least_matches)
        else:
            found = _remaining_links(lists, components, groups, sets, percent, least_matches)
        found = stage(found, "links")
        if links is None or not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            components = stage(connected_components(links), "components")

    classes = groups.join(components, "node", "left").select("set_key", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    return sketches.join(classes, ["set_key", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that with the smallest id."""
    classes = stage(near_duplicate_classes(docs), "classes")
    dropped = stage(classes.where("doc_id <> component_id").select("doc_id").distinct(), "dropped")
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    repeated = classes.groupBy("doc_id").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id"])
