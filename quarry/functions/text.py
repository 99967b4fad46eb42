"""Patterns and predicates for sentences, tokens and terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentences are maximal runs of characters other than '.', '!' and '?'.
SENTENCE_PATTERN = r"[^.!?]+"
# Tokens are runs of letters, marks and digits, optionally joined by hyphens.
# The quantifiers never give back what they took, so that a chain of any
# length needs no recursion in the JVM's matcher.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]++(?:-[\p{L}\p{M}\p{N}]++)*+"
# Only letters of the Basic Multilingual Plane, tested per UTF-16 unit.
BMP_LETTERS_PATTERN = r"\A[\p{L}&&[\x{0}-\x{FFFF}]]*\z"


def is_letter_term(word: Column, min_length: int = 3) -> Column:
    """Words of at least ``min_length`` UTF-16 units, all BMP letters.

    Strings that pass hold only BMP characters, so their code point count is
    their UTF-16 length.
    """
    return (F.length(word) >= min_length) & word.rlike(BMP_LETTERS_PATTERN)
