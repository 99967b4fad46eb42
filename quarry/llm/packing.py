"""Packing of tokenised examples into training sequences.

Vector bin packing: a sequence has limits on its tokens, its segments and its
loss-bearing tokens. The next example to enter is the one whose demand has the
largest dot product with what is left of the limits. Every partition packs its
own rows from a bounded pool, so there is no shuffle and only the last sequence
of a partition can stay partly empty.
"""

from __future__ import annotations

import os
import pickle
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END_OF_TEXT = 1
PIECES = "doc_id long, start long, length long, loss_tokens long, doc_tokens long, sequence_id long, offset long, token_bytes binary"
_POOL = 1024
_WORDS_AT_ONCE = 1000
_PIECE_BITS = 10  # texts reach Python in pieces of 1024 bytes
_BYTES_KEPT = 1 << 23
# Words of these letters stay letters in any normal form and in lower case.
_LETTERS = r"^[a-zÀ-ÖØ-öø-ÿ]+$"
_LETTERS_AND_REST = r"^(?P<letters>[a-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[.,;:!?]*)$"
_ROWS_OUT = 256


class Limits(NamedTuple):
    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048


class Piece(NamedTuple):
    """Tokens ``start`` to ``end`` of a document whose first ``prompt`` tokens bear no loss."""

    doc: int
    start: int
    end: int
    prompt: int
    doc_tokens: int
    token_bytes: bytes

    def loss(self) -> int:
        return self.end - max(self.start, min(self.end, self.prompt))

    def cut(self, size: int) -> tuple[Piece, Piece]:
        at = self.start + size
        return self._replace(end=at, token_bytes=self.token_bytes[: 4 * size]), self._replace(start=at, token_bytes=self.token_bytes[4 * size :])


class BatchEncoder:
    """Texts to token ids, encoding each distinct word of a batch once.

    Ids are kept for later batches, up to about ``_BYTES_KEPT``, so that batches
    can be small. For tokenizers that ignore case, drop white space, never join
    characters across it, and part letters from punctuation.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: pa.Array | None = None
        self.ids, self.starts, self.sizes = np.zeros(0, dtype="<u4"), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def _look_up(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids that hold those of all distinct ``parts``, and where each part's
        begin and how many they are. Only parts not met before are encoded."""
        if self.known is not None and self.known.nbytes + self.ids.nbytes > _BYTES_KEPT:
            self._forget()
        known = parts.slice(0, 0) if self.known is None else self.known
        places = pc.index_in(parts, value_set=known)
        is_new = places.is_null()
        fresh = parts.filter(is_new)
        ids, starts, sizes = self._encode_parts(fresh)
        self.starts, self.sizes = np.concatenate([self.starts, starts + len(self.ids)]), np.concatenate([self.sizes, sizes])
        self.ids, self.known = np.concatenate([self.ids, ids]), pa.concat_arrays([known, fresh])
        at = places.fill_null(0).to_numpy().copy()
        at[np.flatnonzero(is_new)] = len(known) + np.arange(len(fresh))
        return self.ids, self.starts[at], self.sizes[at]

    def _encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all parts, and where each part's begin and how many they are.

        Parts of letters alone are encoded many at a time: each ends with the
        first token that carries the end-of-word mark.
        """
        in_letters = pc.match_substring_regex(parts, _LETTERS)
        letters = parts.filter(in_letters)
        bounds = pa.array([*range(0, len(letters), _WORDS_AT_ONCE), len(letters)], pa.int32())
        blocks = pc.binary_join(pa.ListArray.from_arrays(bounds, letters), " ")
        # One block at a time: the tokenizer's own results are many times larger than the ids.
        encoded = (self.tokenizer.encode_batch_fast([block], add_special_tokens=False)[0] for block in blocks.to_pylist())
        ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), dtype="<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) != len(letters):
            raise ValueError("the tokenizer parts words of letters, or doesn't mark their ends")
        rest = parts.filter(pc.invert(in_letters))
        all_ids, all_sizes = [ids], [np.diff(ends, prepend=0)]
        for at in range(0, len(rest), _WORDS_AT_ONCE):
            others = self.tokenizer.encode_batch_fast(rest.slice(at, _WORDS_AT_ONCE).to_pylist(), add_special_tokens=False)
            all_ids.append(np.fromiter(chain.from_iterable(e.ids for e in others), dtype="<u4"))
            all_sizes.append(np.fromiter(map(len, others), dtype=np.int64, count=len(others)))
        ids, sizes = np.concatenate(all_ids), np.concatenate(all_sizes)
        order = np.concatenate([np.flatnonzero(in_letters), np.flatnonzero(pc.invert(in_letters))])
        starts, counts = np.zeros(len(parts), dtype=np.int64), np.zeros(len(parts), dtype=np.int64)
        starts[order], counts[order] = np.cumsum(sizes) - sizes, sizes
        return ids, starts, counts

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Little-endian 32-bit ids of each text in turn."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        # A text that ends in white space gives an empty last word, without ids.
        distinct = split.flatten().dictionary_encode()
        words = distinct.dictionary
        cut = pc.extract_regex(words, _LETTERS_AND_REST)
        letters, rests = pc.coalesce(pc.struct_field(cut, "letters"), words), pc.struct_field(cut, "rest").fill_null("")
        parts = pa.chunked_array([letters, rests]).combine_chunks().dictionary_encode()
        ids, starts, sizes = self._look_up(parts.dictionary)
        word_parts = parts.indices.to_numpy().reshape(2, -1).T
        ids = _gather(ids, starts[word_parts.ravel()], sizes[word_parts.ravel()])
        sizes = sizes[word_parts].sum(axis=1)
        starts = np.cumsum(sizes) - sizes
        places, offsets = distinct.indices.to_numpy(), split.offsets.to_numpy() - split.offsets[0].as_py()
        for begin, end in zip(offsets[:-1], offsets[1:]):
            used = places[begin:end]
            yield _gather(ids, starts[used], sizes[used])


class _ByValue:
    """Pickles with the definition of its value's class, which workers then
    need not import."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def _cut(column: str) -> Column:
    """A binary column in pieces of bounded size, the last of which is marked."""
    last = F.shiftright(F.greatest(F.length(column), F.lit(1)) - 1, _PIECE_BITS)
    size = 1 << _PIECE_BITS
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(F.substring(F.col(column), i * size + 1, F.lit(size)).alias("piece"), (i == last).alias("ends")))


def whole_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Ids of documents, and twice as many texts: each document's prompt, then its text.

    ``batches`` (doc, piece, ends) hold them in pieces, and may end within a text.
    """
    held: list[pa.RecordBatch] = []
    open_ends = 0
    for batch in batches:
        held.append(batch)
        open_ends += batch["ends"].true_count
        if open_ends < 2:
            continue
        joined = pa.concat_batches(held)
        ends = np.flatnonzero(joined["ends"])
        ends = ends[: len(ends) // 2 * 2] + 1
        held, open_ends = [joined.slice(ends[-1])], open_ends % 2
        pieces = joined["piece"].cast(pa.binary())
        _, offsets, data = pieces.buffers()
        starts = np.frombuffer(offsets, dtype=np.int32)[pieces.offset + np.concatenate([[0], ends])]
        yield joined["doc"].take(pa.array(ends[1::2] - 1)), pa.Array.from_buffers(pa.string(), len(ends), [None, pa.py_buffer(starts), data])


def _gather(ids: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``ids`` from each start on, as many as its count, in a row."""
    ends = np.cumsum(counts)
    return ids[np.repeat(starts - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)]


def pack_pieces(pieces: Iterator[Piece], limits: Limits, least_cut: int = 32, pool_size: int = _POOL) -> Iterator[list[Piece]]:
    """Sequences of pieces within ``limits``.

    When nothing in the pool fits and ``least_cut`` tokens or more are free, the
    largest piece is cut to fill them. Memory holds the pool alone.
    """
    limit = np.array(limits, dtype=float)
    pool: list[Piece] = []
    demand = np.zeros((0, 3))
    more = True
    while more or pool:
        while more and len(pool) < pool_size:
            fresh = []
            for piece in pieces:
                fresh.append(piece)
                if len(pool) + len(fresh) >= pool_size + pool_size // 4:
                    break
            else:
                more = False
            pool += fresh
            demand = np.vstack([demand, np.array([(p.end - p.start, 1, p.loss()) for p in fresh], dtype=float).reshape(-1, 3)])
        sequence: list[Piece] = []
        free = limit.copy()
        while pool:
            fits = (demand <= free).all(axis=1)
            worth = np.where(fits, demand @ (free / limit**2), -1.0)
            best = int(worth.argmax())
            if fits[best]:
                chosen = pool[best]
                pool[best], demand[best] = pool[-1], demand[-1]
                pool.pop()
                demand = demand[:-1]
            else:
                room = int(min(free[0], free[2]))
                if free[1] < 1 or room < least_cut:
                    break
                best = int(demand[:, 0].argmax())
                if demand[best, 0] <= room:
                    break
                chosen, rest = pool[best].cut(room)
                pool[best], demand[best] = rest, (rest.end - rest.start, 1, rest.loss())
            sequence.append(chosen)
            free -= (chosen.end - chosen.start, 1, chosen.loss())
        if sequence:
            yield sequence


def _rows_out(rows: list[tuple]) -> pa.RecordBatch:
    *numbers, token_bytes = zip(*rows)
    names = [c.split()[0] for c in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([*(pa.array(n, pa.int64()) for n in numbers), pa.array(token_bytes, pa.binary())], names)


def pack_documents(
    docs: DataFrame, tokenizer_json: str, limits: Limits = Limits(), id_column: str = "doc_id", text_column: str = "text", prompt_column: str | None = None
) -> DataFrame:
    """Tokenise every document whole, end it with id 1 and pack it.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before it),
    ``length``, ``loss_tokens``, ``doc_tokens``, ``sequence_id``, ``offset``
    (place in the sequence, gapless from 0) and ``token_bytes`` (little-endian
    unsigned 32-bit ids). Tokens of ``prompt_column`` come first and bear no
    loss. A null or empty text is its end token alone; repeated rows are packed
    each; an empty table gives an empty result. Other columns are ignored.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(_ByValue(BatchEncoder(tokenizer_json)))  # a worker loads it once for all its tasks

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shipped.value
        end = np.array([END_OF_TEXT], dtype="<u4")
        step = min(limits.tokens, limits.loss_tokens)

        def pieces() -> Iterator[Piece]:
            for doc_ids, texts in whole_texts(batches):
                pa.default_memory_pool().release_unused()  # Arrow keeps what earlier texts needed
                encoded = encode(texts)
                for doc, head, body in zip(doc_ids.to_pylist(), encoded, encoded):
                    ids = np.concatenate([head, body, end])
                    for at in range(0, len(ids), step):
                        part = ids[at : at + step]
                        yield Piece(doc, at, at + len(part), len(head), len(ids), part.tobytes())

        first = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        for number, sequence in enumerate(pack_pieces(pieces(), limits)):
            offset = 0
            for p in sequence:
                length = p.end - p.start
                rows.append((p.doc, p.start, length, p.loss(), p.doc_tokens, first + number, offset, p.token_bytes))
                offset += length
            if len(rows) >= _ROWS_OUT:
                yield _rows_out(rows)
                rows = []
        if rows:
            yield _rows_out(rows)

    prompt = F.coalesce(F.col(prompt_column), F.lit("")) if prompt_column else F.lit("")
    text = F.coalesce(F.col(text_column), F.lit(""))
    read = docs.select(F.col(id_column).cast("long").alias("doc"), prompt.cast("binary").alias("prompt"), text.cast("binary").alias("text"))
    # A batch holds thousands of rows, which as whole texts may need any amount of memory on both sides.
    return read.select("doc", F.inline(F.concat(_cut("prompt"), _cut("text")))).mapInArrow(pack, PIECES)
