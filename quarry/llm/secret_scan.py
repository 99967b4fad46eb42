"""Secret scans with a trigram inverted index.

From each rule's regular expression follows a Boolean query over trigrams that
every match must hold. Each batch of documents gets postings (trigram to
documents) for the trigrams asked for; a rule's postings are intersected and
united as its query says, and only the documents left are searched with the
expression. Rules without mandatory trigrams search every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from re import _constants as ops
from re import _parser as regex_parser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_BLOCK = 1 << 18
_MOST_STRINGS = 64


class SecretRule(NamedTuple):
    """``least``: characters that ``group`` of a match must have; others are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = [
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
]
MORE_RULES = [
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"),
    SecretRule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
]
RULES = BASE_RULES + MORE_RULES


def _strings(op, arg) -> set[str] | None:
    """All texts that one parsed element can match, if they are few."""
    if op is ops.LITERAL:
        return {chr(arg)}
    if op is ops.IN and all(kind is ops.LITERAL for kind, _ in arg):
        return {chr(c) for _, c in arg}
    if op is ops.BRANCH:
        options = [_sequence_strings(branch) for branch in arg[1]]
        return None if None in options else set().union(*options)
    if op is ops.SUBPATTERN:
        return _sequence_strings(arg[3])
    if op is ops.MAX_REPEAT and arg[1] == 1:
        inner = _sequence_strings(arg[2])
        return None if inner is None else inner | ({""} if arg[0] == 0 else set())
    return None


def _sequence_strings(elements) -> set[str] | None:
    whole = {""}
    for op, arg in elements:
        options = _strings(op, arg)
        if options is None or len(whole) * len(options) > _MOST_STRINGS:
            return None
        whole = {a + b for a in whole for b in options}
    return whole


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """Clauses that all hold for a text with a match, in lower case.

    A clause is a list of trigram sets, one of which the text holds whole. No
    clause means that any text can match.
    """
    clauses: list[list[frozenset[str]]] = []

    def close(texts: set[str]) -> None:
        if all(len(t) >= 3 for t in texts):
            clauses.append(sorted({frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in map(str.lower, texts)}, key=sorted))

    def walk(elements) -> None:
        run = {""}
        for op, arg in elements:
            options = _strings(op, arg)
            if options is not None and len(run) * len(options) <= _MOST_STRINGS:
                run = {a + b for a in run for b in options}
                continue
            close(run)
            run = {""}
            if op is ops.SUBPATTERN:
                walk(arg[3])
            elif op is ops.MAX_REPEAT and arg[0] > 0:
                walk(arg[2])
        close(run)

    walk(regex_parser.parse(pattern))
    return clauses


def build_postings(texts: list[str], trigrams: list[str]) -> dict[str, np.ndarray]:
    """For each trigram, the sorted positions of the texts that hold it in any case."""
    encoded = [t.encode() for t in texts]
    starts = np.cumsum([0] + [len(e) + 1 for e in encoded])[:-1]
    joined = np.frombuffer(b"\0".join(encoded).lower(), dtype=np.uint8)
    codes = np.array([int.from_bytes(t.encode(), "big") for t in trigrams], dtype=np.int64)
    wanted = np.zeros(1 << 24, dtype=np.uint8)
    wanted[codes] = 1
    places, values = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for at in range(0, max(0, len(joined) - 2), _BLOCK):
        part = joined[at : at + _BLOCK + 2].astype(np.uint32)
        code = (part[:-2] << 16) | (part[1:-1] << 8) | part[2:]
        hits = np.flatnonzero(wanted[code])
        places.append(hits + at)
        values.append(code[hits].astype(np.int64))
    held_by, code = np.searchsorted(starts, np.concatenate(places), side="right") - 1, np.concatenate(values)
    return {t: np.unique(held_by[code == c]) for t, c in zip(trigrams, codes)}


def candidates(query: list[list[frozenset[str]]], postings: dict[str, np.ndarray], n_texts: int) -> np.ndarray:
    """Positions of the texts that satisfy a trigram query."""
    found = np.arange(n_texts)
    for clause in query:
        options = []
        for trigrams in clause:
            held = found
            for t in sorted(trigrams, key=lambda t: len(postings[t])):
                held = np.intersect1d(held, postings[t], assume_unique=True)
            options.append(held)
        found = np.unique(np.concatenate(options))
    return found


def scanner(rules: list[SecretRule]) -> Callable[[list[str]], list[list[tuple[str, int, int]]]]:
    """A function from texts to their spans (kind, start, end) by start, then rule."""
    # Trigrams are compared as ASCII; a clause with other characters is left out.
    queries = [[c for c in trigram_query(r.pattern) if all(t.isascii() for s in c for t in s)] for r in rules]
    trigrams = sorted({t for q in queries for clause in q for s in clause for t in s})
    compiled = [re.compile(r.pattern, re.ASCII) for r in rules]

    def scan(texts: list[str]) -> list[list[tuple[str, int, int]]]:
        postings = build_postings(texts, trigrams)
        spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for order, (rule, query, expression) in enumerate(zip(rules, queries, compiled)):
            for i in candidates(query, postings, len(texts)):
                for m in expression.finditer(texts[i]):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        spans[i].append((m.start(), order, m.end()))
        return [[(rules[order].kind, start, end) for start, order, end in sorted(found)] for found in spans]

    return scan


def secret_spans(text: Column, rules: list[SecretRule] = RULES) -> Column:
    """Spans of secrets in a text: array of (kind, start, end) in code points,
    end exclusive, sorted by start and then by rule. Null texts have none."""

    @F.arrow_udf(SPANS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scan = scanner(rules)
        for batch in batches:
            block = np.cumsum(pc.utf8_length(batch).to_numpy(), dtype=np.int64) // _BLOCK
            bounds = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
            # One block of texts at a time becomes Python strings, not the whole batch.
            found = [pa.array(scan(batch[a:b].to_pylist()), _ARROW_SPANS) for a, b in zip(bounds, bounds[1:]) if a < b]
            yield pa.concat_arrays(found) if found else pa.array([], _ARROW_SPANS)
            pa.default_memory_pool().release_unused()

    return find(F.coalesce(text, F.lit("")))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; of
    overlapping spans the first counts and covers the others."""
    merged = F.aggregate(
        spans,
        F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, s: F.struct(
            F.when(
                s["start"] >= done["at"],
                F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("<"), s["kind"], F.lit(">")),
            )
            .otherwise(done["text"])
            .alias("text"),
            F.greatest(s["end"], done["at"]).alias("at"),
        ),
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.greatest(F.length(text), F.lit(1)))),
    )
    return F.when(F.size(spans) > 0, merged).otherwise(text)


def with_secrets_redacted(docs: DataFrame, rules: list[SecretRule] = RULES, text_column: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text_column`` replaced; no row is dropped."""
    found = docs.withColumn("_secret_spans", secret_spans(F.col(text_column), rules))
    return found.withColumn(text_column, redact(F.col(text_column), F.col("_secret_spans"))).drop("_secret_spans")
