"""Personal data in texts: patterns, and a character tagger for what they miss.

The tagger is a bidirectional LSTM over characters with CRF transitions between
tags, written and trained in numpy from labelled spans. It reads overlapping
windows; each character takes its tag from the window in which it lies farthest
from an edge. Every kind of span holds a digit or an at sign, so windows with
neither are known to hold none and are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.sampling import about

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int>>"
WINDOW, STRIDE = 96, 48
_TAGS = 1 + 2 * len(KINDS)  # outside, then the first and later characters of each kind
_MARKS = "@.+-_%() \n,:;/=\"'#"
_CLASSES = len(_MARKS) + 6

_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_NOT_DIGIT = re.compile(r"[^0-9]")


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _holds(kind: str, found: str) -> bool:
    digits = _NOT_DIGIT.sub("", found)
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and _passes_luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans by pattern, by kind and then start; matches that fail their test are dropped."""
    spans = []
    for kind, pattern in _PATTERNS.items():
        if kind == "email" and "@" not in text:
            continue
        if kind == "email":
            spans += _emails(text)
        else:
            spans += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if _holds(kind, m.group())]
    return spans


def _emails(text: str) -> list[tuple[str, int, int]]:
    """Searches from the name before each at sign, as long names without one
    would be read again from each of their characters."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _NAME:
            begin -= 1
        found = _PATTERNS["email"].match(text, begin) if begin < at else None
        if found:
            spans.append(("email", found.start(), found.end()))
        done = found.end() if found else at + 1
        at = text.find("@", done)
    return spans


_NAME = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")


def character_classes(text: str) -> np.ndarray:
    """Small codes: marks one by one, digits, capital, small and other letters, the rest."""
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
    table = np.full(256, _CLASSES - 1, dtype=np.uint8)
    table[ord("0") : ord("9") + 1] = 1
    table[ord("A") : ord("Z") + 1] = 2
    table[ord("a") : ord("z") + 1] = 3
    table[0xC0:] = 4
    for i, mark in enumerate(_MARKS, start=5):
        table[ord(mark)] = i
    return np.where(codes < 256, table[np.minimum(codes, 255)], 4).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Tagger:
    """Bidirectional LSTM with a CRF layer. Class 0 is padding."""

    def __init__(self, hidden: int = 12, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        self.parts = {}
        for side in ("ahead", "back"):
            self.parts[side + "_in"] = draw.normal(0, 0.3, (_CLASSES, 4 * hidden))
            self.parts[side + "_in"][:, hidden : 2 * hidden] += 0.5  # remember at first
            self.parts[side + "_loop"] = draw.normal(0, 1 / np.sqrt(hidden), (hidden, 4 * hidden))
        self.parts["out"] = draw.normal(0, 0.3, (2 * hidden, _TAGS))
        self.parts["bias"] = np.zeros(_TAGS)
        self.parts["moves"] = np.zeros((_TAGS, _TAGS))

    def _read(self, side: str, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states for windows ``x`` (time, windows), in reading order."""
        h = c = np.zeros((x.shape[1], self.hidden))
        states, size = [], self.hidden
        for step in x:
            gates = self.parts[side + "_in"][step] + h @ self.parts[side + "_loop"]
            opened = _sigmoid(gates[:, : 3 * size])
            new = np.tanh(gates[:, 3 * size :])
            before, h_before = c, h
            c = opened[:, size : 2 * size] * before + opened[:, :size] * new
            out = np.tanh(c)
            h = opened[:, 2 * size :] * out
            states.append(h)
            if keep is not None:
                keep.append((opened, new, before, out, h_before))
        return np.array(states)

    def scores(self, x: np.ndarray, keep: dict | None = None) -> np.ndarray:
        kept = (None, None) if keep is None else (keep.setdefault("ahead", []), keep.setdefault("back", []))
        states = np.concatenate([self._read("ahead", x, kept[0]), self._read("back", x[::-1], kept[1])[::-1]], axis=2)
        if keep is not None:
            keep["states"] = states
        return states @ self.parts["out"] + self.parts["bias"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tag path (time, windows) by the Viterbi algorithm."""
        scores = self.scores(x)
        best, links = scores[0], []
        for step in scores[1:]:
            options = best[:, :, None] + self.parts["moves"]
            links.append(options.argmax(axis=1))
            best = options.max(axis=1) + step
        path = [best.argmax(axis=1)]
        for link in reversed(links):
            path.append(link[np.arange(len(path[-1])), path[-1]])
        return np.array(path[::-1])

    def gradients(self, x: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean negative log-likelihood of ``tags``."""
        keep: dict = {}
        scores, moves = self.scores(x, keep), self.parts["moves"]
        steps, windows, _ = scores.shape

        def total(values: np.ndarray, axis: int) -> np.ndarray:
            top = values.max(axis=axis, keepdims=True)
            return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)

        ahead, back = [scores[0]], [np.zeros_like(scores[0])]
        for t in range(1, steps):
            ahead.append(total(ahead[-1][:, :, None] + moves, 1) + scores[t])
            back.append(total(moves + (scores[steps - t] + back[-1])[:, None, :], 2))
        back = back[::-1]
        norm = total(ahead[-1], 1)
        of_scores = np.exp(np.array(ahead) + np.array(back) - norm[:, None])
        of_moves = np.zeros_like(moves)
        for t in range(1, steps):
            of_moves += np.exp(ahead[t - 1][:, :, None] + moves + (scores[t] + back[t])[:, None, :] - norm[:, None, None]).sum(axis=0)
        np.add.at(of_moves, (tags[:-1].ravel(), tags[1:].ravel()), -1)
        of_scores[np.arange(steps)[:, None], np.arange(windows), tags] -= 1

        slopes = {"moves": of_moves, "bias": of_scores.sum((0, 1)), "out": np.einsum("tbh,tbk->hk", keep["states"], of_scores)}
        of_states, size = of_scores @ self.parts["out"].T, self.hidden
        for side, order, part in (("ahead", 1, of_states[:, :, :size]), ("back", -1, of_states[:, :, size:])):
            loop = self.parts[side + "_loop"]
            of_in, of_loop = np.zeros_like(self.parts[side + "_in"]), np.zeros_like(loop)
            of_h = of_c = np.zeros((windows, size))
            for step, slope, (opened, new, before, out, h_before) in zip(x[::order][::-1], part[::order][::-1], keep[side][::-1]):
                of_h = of_h + slope
                of_c = of_c + of_h * opened[:, 2 * size :] * (1 - out**2)
                of_opened = np.concatenate([of_c * new, of_c * before, of_h * out], axis=1)
                of_gates = np.concatenate([of_opened * opened * (1 - opened), of_c * opened[:, :size] * (1 - new**2)], axis=1)
                np.add.at(of_in, step, of_gates)
                of_loop += h_before.T @ of_gates
                of_h, of_c = of_gates @ loop.T, of_c * opened[:, size : 2 * size]
            slopes |= {side + "_in": of_in, side + "_loop": of_loop}
        return {name: slope / windows for name, slope in slopes.items()}

    def train(self, x: np.ndarray, tags: np.ndarray, rounds: int = 300, batch: int = 48, rate: float = 0.02, seed: int = 7) -> Tagger:
        """Adam on random batches of windows (time, windows)."""
        draw = np.random.default_rng(seed)
        mean, square = ({n: np.zeros_like(p) for n, p in self.parts.items()} for _ in range(2))
        for i in range(1, rounds + 1):
            chosen = draw.integers(0, x.shape[1], batch)
            for name, slope in self.gradients(x[:, chosen], tags[:, chosen]).items():
                slope = np.clip(slope, -1, 1)
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                step = mean[name] / (1 - 0.9**i) / (np.sqrt(square[name] / (1 - 0.99**i)) + 1e-8)
                self.parts[name] = self.parts[name] - rate * (1 - 0.9 * i / rounds) * step
        return self


def labelled_windows(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Classes and tags of the windows of a text that hold a digit or an at sign."""
    tags = np.zeros(len(text), dtype=np.uint8)
    for kind, start, end in spans:
        tags[start:end] = 2 + 2 * KINDS.index(kind)
        tags[start] -= 1
    codes = character_classes(text)
    for start in _window_starts(codes):
        x, y = np.zeros(WINDOW, dtype=np.uint8), np.zeros(WINDOW, dtype=np.uint8)
        part = codes[start : start + WINDOW]
        x[: len(part)], y[: len(part)] = part, tags[start : start + WINDOW]
        yield x, y


def _window_starts(codes: np.ndarray) -> np.ndarray:
    marked = np.flatnonzero((codes == 1) | (codes == 5))
    near = np.unique(marked // STRIDE)
    return np.unique(np.concatenate([near, near - 1])).clip(0) * STRIDE


def fit_tagger(docs: DataFrame, most_texts: int = 2_000, most_windows: int = 6_000) -> Tagger:
    """Train on spans that the patterns label in at most about ``most_texts``
    documents with digits or at signs, chosen by a hash of their text. Of their
    windows, those ``most_windows`` count whose place in their text hashes lowest."""
    chosen = about(docs.where(F.col("text").rlike("[0-9@]")).select("text"), most_texts, by="text")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                windows = [(key, at, x.tobytes(), tags.tobytes()) for at, (x, tags) in enumerate(labelled_windows(text, pattern_spans(text)))]
                yield pd.DataFrame(windows, columns=["key", "at", "x", "tags"])

    windows = chosen.select(F.xxhash64("text").alias("key"), "text").mapInPandas(read, "key long, at long, x binary, tags binary")
    drawn = windows.orderBy(F.xxhash64("key", "at"), "x").limit(most_windows).collect()
    tagger = Tagger()
    if not drawn:
        return tagger
    x, tags = (np.array([np.frombuffer(row[part], dtype=np.uint8) for row in drawn]).T for part in ("x", "tags"))
    return tagger.train(x, tags)


def tagged_spans(texts: list[str], tagger: Tagger, at_once: int = 512) -> list[list[tuple[str, int, int]]]:
    """Spans that the tagger finds in whole texts, by start."""
    codes = [character_classes(t) for t in texts]
    windows = [(i, start) for i, c in enumerate(codes) for start in _window_starts(c)]
    tags = {i: np.zeros(len(codes[i]), dtype=np.uint8) for i, _ in windows}
    depth = {i: np.zeros(len(codes[i]), dtype=np.uint8) for i in tags}
    centre = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.uint8)
    for begin in range(0, len(windows), at_once):
        part = windows[begin : begin + at_once]
        x = np.zeros((WINDOW, len(part)), dtype=np.uint8)
        for k, (i, start) in enumerate(part):
            read = codes[i][start : start + WINDOW]
            x[: len(read), k] = read
        for k, path in enumerate(tagger.decode(x).T):
            i, start = part[k]
            here = slice(start, start + WINDOW)
            size = len(depth[i][here])
            deeper = centre[:size] > depth[i][here]
            tags[i][here][deeper], depth[i][here][deeper] = path[:size][deeper], centre[:size][deeper]
    spans: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for i, found in tags.items():
        inside = np.flatnonzero(found)
        kind = (found[inside] - 1) // 2
        cuts = np.flatnonzero((np.diff(inside) > 1) | (np.diff(kind.astype(int)) != 0) | (found[inside][1:] % 2 == 1)) + 1
        for run in np.split(inside, cuts) if len(inside) else []:
            start, end = int(run[0]), int(run[-1]) + 1
            if _plausible(texts[i][start:end]):
                spans[i].append((KINDS[(int(found[start]) - 1) // 2], start, end))
    return spans


def _plausible(found: str) -> bool:
    """Tagged text counts if it holds an at sign or seven digits."""
    return "@" in found or len(_NOT_DIGIT.sub("", found)) >= 7


def personal_spans(text: Column, tagger: Tagger) -> Column:
    """Personal data in a whole text: array of (kind, start, end) in code points,
    end exclusive, by kind and then start.

    All spans by pattern, and then those of the tagger that overlap none of them,
    under kinds of their own such as ``card_like``.
    Null and empty texts have none.
    """
    parts = dict(tagger.parts)

    @F.pandas_udf(SPANS)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = Tagger()
        model.parts = {name: part.astype(np.float32) for name, part in parts.items()}
        for batch in batches:
            out = []
            for begin in range(0, len(batch), 500):
                texts = batch.iloc[begin : begin + 500].tolist()
                for text, tagged in zip(texts, tagged_spans(texts, model)):
                    by_pattern = pattern_spans(text)
                    more = [s for s in tagged if all(s[2] <= start or s[1] >= end for _, start, end in by_pattern)]
                    more.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
                    found = by_pattern + [(f"{kind}_like", start, end) for kind, start, end in more]
                    out.append([{"kind": k, "start": s, "end": e} for k, s, e in found])
            yield pd.Series(out, dtype=object)

    return find(F.coalesce(text, F.lit("")))
