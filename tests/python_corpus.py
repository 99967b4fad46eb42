"""A plain-Python statement of the corpus job, for comparison in tests.

It parses records with ElementTree and tokenises with the ``regex``
module, one record at a time; it is only meant for small inputs.
"""

from __future__ import annotations

import re
import unicodedata
import xml.etree.ElementTree as ET
from collections import Counter
from datetime import datetime, timezone

import regex

SENTENCE = regex.compile(r"[^.!?]+")
TOKEN = regex.compile(r"[\p{L}\p{M}\p{N}]+(?:-[\p{L}\p{M}\p{N}]+)*")
FIELDS = ["title", "page_id", "revision_id", "rev_timestamp", "text"]
REASONS = ["missing_title", "missing_page_id", "missing_revision_id", "missing_timestamp", "missing_text"]


def parse(record: str):
    """(title, page_id, revision_id, rev_timestamp, text, is_corrupt)."""
    try:
        page = ET.fromstring(record)
    except ET.ParseError:
        return (None,) * 5 + (True,)

    def content(el):
        return None if el is None else (el.text or "")

    revs = page.findall("revision")
    last = revs[-1] if revs else None

    def rev(tag):
        return None if last is None else content(last.find(tag))

    return (content(page.find("title")), content(page.find("id")), rev("id"), rev("timestamp"), rev("text"), False)


def reason(parsed):
    if parsed[5]:
        return "malformed"
    for value, name in zip(parsed[:5], REASONS):
        if value is None:
            return name
    return None


def _int(s):
    m = re.fullmatch(r"\s*([0-9]+)\s*", s)
    return int(m.group(1)) if m else None


def _ts(s):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z", s):
        return None
    try:
        return datetime.strptime(s, "%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return None


def keyed(rows):
    """Valid rows (dump_file, byte_offset, parsed...) with integer ids and times."""
    out = []
    for dump_file, offset, p in rows:
        if reason(p) is not None:
            continue
        pid, rid, ts = _int(p[1]), _int(p[2]), _ts(p[3])
        if pid is None or rid is None or ts is None:
            continue
        out.append((pid, rid, ts, p[0], p[4], dump_file, offset))
    return out


def latest(rows):
    best = {}
    for r in keyed(rows):
        key = (-r[2].replace(tzinfo=timezone.utc).timestamp(), -r[1], r[5], r[6])
        if r[0] not in best or key < best[r[0]][0]:
            best[r[0]] = (key, r)
    return {pid: v[1] for pid, v in best.items()}


def tokens(text):
    for si, m in enumerate(SENTENCE.finditer(text)):
        for ti, t in enumerate(TOKEN.findall(m.group(0))):
            yield si, ti, t


def is_letter_word(w):
    units = len(w.encode("utf-16-le")) // 2
    return units > 2 and all(ord(c) <= 0xFFFF and unicodedata.category(c).startswith("L") for c in w)


def doc_terms(text, lexicon, stop):
    out = []
    for si, ti, tok in tokens(text):
        lemma = lexicon.get(tok.lower(), tok)
        if is_letter_word(lemma) and lemma not in stop:
            out.append((si, ti, lemma.lower()))
    return out


def term_frequency(docs, lexicon, stop):
    tf = {}
    for doc_id, text in docs.items():
        for term, n in Counter(t for _, _, t in doc_terms(text, lexicon, stop)).items():
            tf[(doc_id, term)] = n
    return tf
