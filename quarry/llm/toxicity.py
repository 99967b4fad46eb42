"""Toxicity scores of texts whose toxic words may be disguised.

A word written with digits, symbols, spaced-out or repeated letters is taken as
the output of a noisy channel. Its characters span a lattice of what they may
stand for, and the Viterbi path through it under a character trigram model of
the whole corpus is the restored word. Restored words are then scored by how
much more often labelled toxic documents hold them, or their beginnings, than
texts of the same length hold them by chance.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.sampling import about

# What a character may stand for besides itself.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou"}
SEPARATORS = ".-_*~'"
DISGUISE_COST, DROP_COST = 1.0, 0.5
LETTERS = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïñòóôõöùúûüýÿßœ"
_CLASSES = 64
_BEGINNINGS = (4, 5, 6)
_LONGEST_KEPT = 100  # longer runs hardly come twice
_MIXED = re.compile(r"[^\W\d_][0-9@$!|+€*.\-_~']+[^\W\d_]|(?<![0-9@$!|+€])[0-9@$!|+€]++[^\W\d_]{2}|[^\W\d_]{2}[0-9@$|+€]+$")
_REPEATED = re.compile(r"([^\W\d_])\1")
_SIGN = rf"(?:[^\W\d_]|[{re.escape(''.join(DISGUISES))}])"
_SPACED = re.compile(rf"(?<![^\W_])(?:{_SIGN}[\s.\-_~']+){{2,}}{_SIGN}(?![^\W_])")
_WORD = re.compile(r"[^\W\d_]+")


def _letter_classes() -> np.ndarray:
    table = np.zeros(1 << 16, dtype=np.uint8)  # 0: anything but a letter
    for i, letter in enumerate(LETTERS, start=1):
        table[ord(letter)] = table[ord(letter.upper()) if len(letter.upper()) == 1 else ord(letter)] = i
    return table


def character_model(docs: DataFrame) -> np.ndarray:
    """Log-probability of a letter after two others, from every text of ``docs``.

    A 64 x 64 x 64 table; 0 stands for the edge of a word.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, totals = _letter_classes(), np.zeros(_CLASSES**3, dtype=np.int64)
        for batch in batches:
            for start in range(0, len(batch), 256):
                joined = "  ".join(batch["text"][start : start + 256].to_pylist())
                codes = np.frombuffer(f"  {joined}  ".encode("utf-32-le"), dtype="<u4")
                for at in range(0, len(codes), 1 << 20):
                    c = classes[np.minimum(codes[at : at + (1 << 20) + 2], 0xFFFF)].astype(np.int32)
                    totals += np.bincount((c[:-2] << 12) | (c[1:-1] << 6) | c[2:], minlength=_CLASSES**3)
        filled = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(totals[filled])], ["trigram", "n"])

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    counts = np.zeros(_CLASSES**3)
    for trigram, n in texts.mapInArrow(count, "trigram long, n long").groupBy("trigram").agg(F.sum("n")).collect():
        counts[trigram] = n
    counts = counts.reshape(_CLASSES, _CLASSES, _CLASSES)
    pairs = counts.sum(axis=0)  # what a letter's follower is like, for rare contexts
    backed_off = (pairs + 0.1) / (pairs + 0.1).sum(axis=1, keepdims=True)
    return np.log((counts + 5 * backed_off) / (counts.sum(axis=2, keepdims=True) + 5)).astype(np.float32)


def restorer(model: np.ndarray) -> Callable[[str], str]:
    """A function that restores a disguised word or run of words, in lower case.

    A separator may stand for nothing or for the edge between two words.
    """
    index = {letter: i for i, letter in enumerate(LETTERS, start=1)} | {" ": 0}

    def decode(word: str) -> str:
        # Cost and letters (the last one and those before), by the last two written.
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        previous = ""
        for char in word.lower():
            options = [(letter, DISGUISE_COST) for letter in DISGUISES.get(char, "")]
            if char in index and char != " ":
                options.append((char, 0.0))
            separates = char.isspace() or char in SEPARATORS
            if separates:
                options.append((" ", 0.0))
            if separates or not options or (char == previous and char.isalpha()):
                options.append(("", DROP_COST))
            following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, letters) in paths.items():
                for letter, extra in options:
                    if letter == " " and b == 0:
                        continue  # no word has begun
                    state = (b, index[letter]) if letter else (a, b)
                    total = cost + extra - (float(model[a, b, state[1]]) if letter else 0.0)
                    if state not in following or total < following[state][0]:
                        following[state] = total, (letter, letters) if letter else letters
            paths, previous = following, char
        ends = ((cost - (float(model[a, b, 0]) if b else 0.0), letters) for (a, b), (cost, letters) in paths.items())
        letters, written = min(ends, key=lambda end: end[0])[1], []
        while letters:
            letter, letters = letters
            written.append(letter)
        return "".join(reversed(written)).strip()

    kept = lru_cache(maxsize=50_000)(decode)
    return lambda word: kept(word) if len(word) <= _LONGEST_KEPT else decode(word)


def restored_words(text: str, restore: Callable[[str], str]) -> set[str]:
    """The distinct words of a text, those in disguise also as restored.

    Where words end in a run of single letters is a guess, so the beginnings of
    words at every letter of the run are added.
    """
    words = set(_WORD.findall(text.lower()))
    disguised = {word for word in words if _REPEATED.search(word)}
    for token in set(text.split()):
        core = token.strip(",;:?\"'()#%&*").rstrip(".!")
        if not core.isalpha() and _MIXED.search(core):
            disguised.add(core)
    for core in disguised:
        words.update(restore(core).split())
    for run in {m.group() for m in _SPACED.finditer(text) if _WORD.search(m.group())}:  # others are numbers
        restored = restore(run)
        words.update(restored.split())
        letters = restored.replace(" ", "")
        words.update(letters[at : at + _BEGINNINGS[-1]] for at in range(len(letters) - _BEGINNINGS[0] + 1))
    return words


def _features(word: str) -> tuple[int, ...]:
    """Hashes of a word and its beginnings; short words repeat the first."""
    whole = crc32((word + "$").encode())
    return (whole, *(crc32(word[:n].encode()) if len(word) >= n else whole for n in _BEGINNINGS))


class ToxicityModel(NamedTuple):
    """A character model, weights by feature and a logistic curve over the evidence.

    A weight is the share of toxic documents that hold the feature for being
    toxic, and how often it turns up by chance per distinct word of a text.
    """

    characters: np.ndarray
    weights: dict[int, tuple[float, float]]
    slope: float
    offset: float


def _weights(found: list[np.ndarray], toxic: np.ndarray) -> dict[int, tuple[float, float]]:
    """Weights of the features that toxic documents hold too often for chance.

    ``found`` has a row of features for each distinct word of a document. With
    many thousand features some always look toxic by luck, so the bar rises with
    their number until less than one such feature is to be expected.
    """

    def count(label: int) -> tuple[np.ndarray, np.ndarray, int]:
        chosen = [f for f, is_toxic in zip(found, toxic) if is_toxic == label]
        features, n = np.unique(np.concatenate([np.zeros(0, np.uint32), *map(np.unique, chosen)]), return_counts=True)
        return features, n, max(1, sum(map(len, chosen)))

    (in_toxic, n, toxic_words), (in_clean, m, clean_words) = count(1), count(0)
    _, at, at_clean = np.intersect1d(in_toxic, in_clean, assume_unique=True, return_indices=True)
    clean = np.zeros(len(n))
    clean[at] = m[at_clean]
    rate = (clean + 1) / clean_words
    expected = rate * toxic_words
    strong = (n > expected) & (n * np.log(n / expected) - (n - expected) > np.log(max(1, len(n))))
    share = (n - expected) / (toxic.sum() + 1)
    return dict(zip(in_toxic[strong].tolist(), zip(share[strong].tolist(), rate[strong].tolist())))


def _evidence(words: Iterable[tuple[int, ...]], size: int, weights: dict[int, tuple[float, float]]) -> float:
    """Sum of the log-odds of all toxic features in a text of ``size`` distinct words.

    Each word counts by its strongest feature, and each feature once. The longer
    a text, the likelier it holds a feature by chance and the less that says.
    """
    strongest = {}
    for features in words:
        odds = []
        for feature in features:
            if feature in weights:
                share, rate = weights[feature]
                odds.append((math.log1p(share / math.expm1(min(rate * size, 500.0))), feature))
        if odds:
            most, feature = max(odds)
            strongest[feature] = most
    return math.fsum(strongest.values())


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_labels: int = 6_000) -> ToxicityModel:
    """Learn characters from all ``docs`` and words from the labelled ones.

    ``labels`` holds doc_id and toxic (0, 1, or null for unknown). At most about
    ``most_labels`` labelled documents are used, chosen by a hash of their id.
    Without labels of both kinds every score is the share of toxic labels.
    """
    characters = character_model(docs)
    known = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    chosen = about(known, most_labels, by="doc_id")
    shipped = docs.sparkSession.sparkContext.broadcast(characters)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restore = restorer(shipped.value)
        for batch in batches:
            found = [np.array([_features(w) for w in restored_words(t, restore)], dtype=np.uint32).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "features": found})

    texts = docs.join(F.broadcast(chosen), "doc_id").select("toxic", F.coalesce("text", F.lit("")).alias("text"))
    rows = texts.mapInPandas(read, "toxic int, features binary").toLocalIterator()
    toxic_list, found = [], []
    for label, features in rows:
        toxic_list.append(label)
        found.append(np.frombuffer(features, dtype=np.uint32).reshape(-1, 1 + len(_BEGINNINGS)))
    toxic = np.array(toxic_list, dtype=int)
    if not 0 < toxic.sum() < len(toxic):
        rate = min(max(toxic.mean() if len(toxic) else 0.0, 1e-6), 1 - 1e-6)
        return ToxicityModel(characters, {}, 0.0, float(np.log(rate / (1 - rate))))

    # Evidence of documents that the weights haven't seen, to fit the logistic curve.
    evidence, fold = np.zeros(len(toxic)), np.zeros(len(toxic), dtype=int)
    for label in (0, 1):  # both kinds in every fold
        fold[toxic == label] = np.arange((toxic == label).sum()) % 5
    for k in range(5):
        weights = _weights([f for f, i in zip(found, fold) if i != k], toxic[fold != k])
        evidence[fold == k] = [_evidence(f.tolist(), len(f), weights) for f, i in zip(found, fold) if i == k]
    slope, offset = 1.0, 0.0
    for _ in range(50):  # Newton's method with a slight pull to 0
        p = 1 / (1 + np.exp(-(slope * evidence + offset)))
        gradient = np.array([((p - toxic) * evidence).sum() + 0.1 * slope, (p - toxic).sum() + 0.01 * offset])
        w = p * (1 - p)
        curvature = np.array([[(w * evidence**2).sum() + 0.1, (w * evidence).sum()], [(w * evidence).sum(), w.sum() + 0.01]])
        slope, offset = np.array([slope, offset]) - np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    return ToxicityModel(characters, _weights(found, toxic), float(slope), float(offset))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) of every whole text, read as restored.

    Null and empty texts have the score of a text without toxic words. An
    existing column ``toxicity`` is replaced.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        characters, weights, slope, offset = shipped.value
        restore = restorer(characters)
        of_word: dict[str, tuple[int, ...]] = {}

        def known(word: str) -> tuple[int, ...]:
            found = of_word.get(word)
            if found is None:
                if len(of_word) > 300_000:
                    of_word.clear()
                found = of_word[word] = tuple(f for f in _features(word) if f in weights)
            return found

        for batch in batches:
            evidence = []
            for text in batch:  # one at a time becomes a Python string, not the whole batch
                words = restored_words(text.as_py(), restore)
                evidence.append(_evidence(filter(None, map(known, words)), len(words), weights))
            yield pa.array(1 / (1 + np.exp(-(slope * np.array(evidence, dtype=float) + offset))))

    return docs.withColumn("toxicity", score(F.coalesce("text", F.lit(""))))
