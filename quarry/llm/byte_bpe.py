"""Byte-level BPE: texts to token ids and back.

Lookup has two tiers. Most pre-tokens are tokens of the vocabulary as they
stand; a minimal perfect hash finds those, many at a time. The others start as
linked single bytes, and a heap of neighbouring pairs merges them by rank.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.shingles import mix

# Contractions, words, numbers, other signs and white space, each a pre-token.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PARTS_AT_ONCE = 200_000
_TRIALS_AT_ONCE = 1024
_MERGES_KEPT = 1 << 18
_LONG_TEXT = 1 << 20
_START = (1 << 40) - 1
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def parse_ranks(text: str) -> list[bytes]:
    """The tokens of a rank file (base64 of the token, blank, rank), by rank."""
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in (line.split() for line in text.splitlines() if line))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [token for _, token in ranked]


class PerfectHash:
    """Maps n distinct byte strings to the slots 0 to n - 1, one each.

    Keys are dealt into buckets. From the largest bucket to the smallest, each
    takes the first displacement that sends all its keys to free slots.
    """

    def __init__(self, keys: list[bytes]):
        table = pa.array(keys, pa.binary())
        self.size = len(keys)
        self.longest = max(map(len, keys))
        hashes = self._hashes(table)
        if len(np.unique(hashes)) < self.size:
            raise ValueError("two keys are equal or share their 64-bit hash")
        self.displacements = np.zeros(self.size // 4 + 1, dtype=np.uint64)
        buckets = (hashes % np.uint64(len(self.displacements))).astype(np.int64)
        sizes = np.bincount(buckets, minlength=len(self.displacements))
        members = np.split(hashes[np.argsort(buckets, kind="stable")], np.cumsum(sizes)[:-1])
        free = np.ones(self.size, dtype=bool)
        for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]:
            self.displacements[bucket], slots = self._place(members[bucket], free)
            free[slots] = False
        self.positions = np.argsort(self._slots(hashes, self._displaced(hashes)))
        self.keys = table.take(pa.array(self.positions))

    def _hashes(self, keys: pa.Array) -> np.ndarray:
        """64-bit hashes of keys no longer than the table's longest."""
        ends = np.cumsum(pc.binary_length(keys).to_numpy(zero_copy_only=False), dtype=np.int64)
        starts = np.concatenate([[0], ends[:-1]])
        content = np.frombuffer(b"".join(keys.to_pylist()), dtype=np.uint8).astype(np.uint64)
        powers = np.power(_FACTOR, np.arange(self.longest, dtype=np.uint64))
        terms = (content + np.uint64(1)) * powers[np.arange(len(content)) - np.repeat(starts, ends - starts)]
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(terms, dtype=np.uint64)])
        return mix(sums[ends] - sums[starts])

    def _displaced(self, hashes: np.ndarray) -> np.ndarray:
        return self.displacements[hashes % np.uint64(len(self.displacements))]

    def _slots(self, hashes: np.ndarray, displacement: np.ndarray) -> np.ndarray:
        return (mix(hashes ^ mix(displacement + np.uint64(1))) % np.uint64(self.size)).astype(np.int64)

    def _place(self, hashes: np.ndarray, free: np.ndarray) -> tuple[int, np.ndarray]:
        start = 0
        while True:
            trials = np.arange(start, start + _TRIALS_AT_ONCE, dtype=np.uint64)
            slots = np.sort(self._slots(hashes[None, :], trials[:, None]), axis=1)
            fits = free[slots].all(axis=1) & (np.diff(slots, axis=1) > 0).all(axis=1)
            if fits.any():
                return start + int(fits.argmax()), slots[fits.argmax()]
            start += _TRIALS_AT_ONCE

    def find(self, keys: pa.Array) -> np.ndarray:
        """The position of each key in the list given at first, -1 if not there."""
        found = np.full(len(keys), -1, dtype=np.int64)
        short = np.flatnonzero(pc.binary_length(keys).to_numpy(zero_copy_only=False) <= self.longest)
        if len(short):
            asked = keys.take(pa.array(short))
            hashes = self._hashes(asked)
            slots = self._slots(hashes, self._displaced(hashes))
            same = pc.equal(asked, self.keys.take(pa.array(slots))).to_numpy(zero_copy_only=False)
            found[short[same]] = self.positions[slots[same]]
        return found


def merge_bytes(part: bytes, pairs: list[int], ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Token ids of one pre-token: of all neighbours whose union is a token, the
    pair of lowest rank merges first, the leftmost on ties.

    ``pairs`` has the pair that starts at each byte: its rank and then its start
    as one number, or -1 if the two are no token.
    """
    size = len(part)
    after, before = [*range(1, size + 1)], [*range(-1, size)]
    rank_of = ranks.get
    heap = [pair for pair in pairs if pair >= 0]
    heapify(heap)
    while heap:
        pair = heappop(heap)
        start = pair & _START
        if pairs[start] != pair:
            continue  # one of the two has merged with another since
        middle = after[start]
        end = after[middle]
        after[start], before[end], pairs[middle], pairs[start] = end, start, -1, -1
        if end < size and (rank := rank_of(part[start : after[end]])) is not None:
            pairs[start] = (rank << 40) + start
            heappush(heap, pairs[start])
        left = before[start]
        if left >= 0:
            if (rank := rank_of(part[left:end])) is None:
                pairs[left] = -1
            else:
                pairs[left] = (rank << 40) + left
                heappush(heap, pairs[left])
    ids, start = [], 0
    while start < size:
        ids.append(ranks[part[start : after[start]]])
        start = after[start]
    return tuple(ids)


def _lists(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)


class ByteBpe:
    """An encoder and decoder for a vocabulary given by rank.

    Every single byte must be a token.
    """

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.whole = PerfectHash(tokens)

    def encoder(self):
        """A function from an Arrow array of texts to one of their token ids."""
        ranks = {token: rank for rank, token in enumerate(self.tokens)}
        split = regex.compile(SPLIT_PATTERN)
        byte_pairs = np.array([ranks.get(bytes(pair), -1) for pair in np.ndindex(256, 256)]) << 40
        merged: dict[bytes, tuple[int, ...]] = {}

        def merge(parts: list[bytes]) -> None:
            """Add the ids of ``parts`` to those known from earlier."""
            ends = np.cumsum([len(part) for part in parts])
            starts = np.concatenate([[0], ends[:-1]])
            content = np.frombuffer(b"".join(parts), dtype=np.uint8).astype(np.int64)
            ranked = np.append(byte_pairs[content[:-1] * 256 + content[1:]], -1)
            ranked[ends - 1] = -1
            pairs = np.where(ranked < 0, -1, ranked + np.arange(len(content)) - np.repeat(starts, ends - starts)).tolist()
            for part, start, end in zip(parts, starts.tolist(), ends.tolist()):
                merged[part] = merge_bytes(part, pairs[start:end], ranks)

        def parts_of(text: str) -> Iterator[str]:
            # Finding all parts at once is faster, but a long text may have very many.
            return iter(split.findall(text)) if len(text) <= _LONG_TEXT else (m.group() for m in split.finditer(text))

        def encode_parts(parts: list[str]) -> pa.ListArray:
            distinct = pa.array(parts, pa.string()).dictionary_encode()
            words = distinct.dictionary.cast(pa.binary())
            found = self.whole.find(words)
            missed = found < 0
            others = words.filter(pa.array(missed)).to_pylist()
            if len(merged) > _MERGES_KEPT:
                merged.clear()
            if fresh := [part for part in others if part not in merged]:
                merge(fresh)
            ids = [merged[part] for part in others]
            sizes = np.ones(len(words), dtype=np.int64)
            sizes[missed] = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
            flat = np.repeat(found, sizes)
            flat[np.repeat(missed, sizes)] = np.fromiter(chain.from_iterable(ids), dtype=np.int64)
            return _lists(sizes, pa.array(flat, pa.int32())).take(distinct.indices)

        def encode(texts: pa.Array) -> pa.ListArray:
            sizes, chunks, parts, owners = np.zeros(len(texts), dtype=np.int64), [], [], []

            def flush() -> None:
                encoded = encode_parts(parts)
                counts = np.diff(encoded.offsets.to_numpy())
                np.add.at(sizes, np.repeat([o for o, _ in owners], [n for _, n in owners]), counts)
                chunks.append(encoded.flatten())
                parts.clear()
                owners.clear()

            for at, text in enumerate(texts):
                found = parts_of(text.as_py() or "")
                while fresh := list(islice(found, _PARTS_AT_ONCE - len(parts))):
                    parts.extend(fresh)
                    owners.append((at, len(fresh)))
                    if len(parts) == _PARTS_AT_ONCE:
                        flush()
            if parts:
                flush()
            ids = pa.concat_arrays(chunks) if chunks else pa.array([], pa.int32())
            return _lists(sizes, ids)

        return encode

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for."""
        joined = pa.array(self.tokens, pa.binary()).take(ids.flatten())
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(joined).to_numpy(zero_copy_only=False), dtype=np.int64)])
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False), dtype=np.int64)])
        return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends[bounds].astype(np.int32)), joined.buffers()[2]])


def encode_text(text: Column, bpe: ByteBpe) -> Column:
    """Token ids of a whole text; none for a null or empty one."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(bpe.encoder(), batches)

    return encode(text)


def decode_ids(ids: Column, bpe: ByteBpe) -> Column:
    """The bytes of a text from its token ids; null ids give no bytes."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(bpe.decode, batches)

    return decode(F.coalesce(ids, F.array().cast("array<int>")))
