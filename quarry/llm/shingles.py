"""Word shingles of texts as 64-bit hashes, computed for whole Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WORDS = 5
_TEXTS_AT_ONCE = 1000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, size: int = WORDS) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted.

    A-Z count as lower case and words end at ASCII white space. A text with
    fewer than ``size`` words has its whole sequence as its one shingle; a text
    without words, or a null, has none. Only ``_TEXTS_AT_ONCE`` texts are held
    as words at a time.
    """
    for at in range(0, len(texts), _TEXTS_AT_ONCE):
        yield from _shingle_sets(texts.slice(at, _TEXTS_AT_ONCE), size)
        pa.default_memory_pool().release_unused()  # Arrow keeps what these words needed


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    distinct = split.flatten().dictionary_encode()
    forms = distinct.dictionary.to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(forms, categorize=False) if len(forms) else np.zeros(0, dtype=np.uint64)
    places = distinct.indices.to_numpy()
    offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
    empty = np.flatnonzero(forms == "")
    for begin, end in zip(offsets[:-1], offsets[1:]):
        used = places[begin:end]
        if len(empty):  # what white space at either end of a text leaves
            used = used[used != empty[0]]
        words = hashes[used]
        count = max(1, len(words) - size + 1) if len(words) else 0
        found = np.full(count, min(len(words), size), dtype=np.uint64)
        for i in range(min(len(words), size)):
            found = found * _FACTOR + words[i : i + count]
        yield np.unique(mix(found))
