"""Splitting and number tests for comma-separated lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number after trimming spaces: optional sign, digits with an optional
# fraction or a fraction alone, optional exponent. Anchored with \A and \z
# where it is used: Java's '$' would also match before a final CR or LF.
NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def split_fields(line: Column | str) -> Column:
    """Split a raw line on commas, dropping trailing empty fields.

    One trailing carriage return is removed first. No quoting and no
    trimming. An empty line gives one empty field and a line of commas gives
    none, as the JVM's ``String.split`` does.
    """
    line = F.col(line) if isinstance(line, str) else line
    # One trailing CR goes, then every trailing comma before it.
    without_return = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
    stripped = F.rtrim(without_return, F.lit(","))
    only_commas = (stripped == "") & ~line.isin("", "\r")
    return F.when(only_commas, F.array().cast("array<string>")).otherwise(F.split(stripped, ",", -1))


def once(df, **columns: Column):
    """Adds columns computed exactly once per row.

    The expressions go through a one-row generator (``inline`` of a
    one-element array). Filters on the new columns stop at the generator
    instead of being pushed below it with the expressions copied into them,
    so an expensive parse is neither repeated nor re-evaluated per use.
    """
    struct = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(struct)))


def is_number(field: Column) -> Column:
    """True when the field, with surrounding spaces trimmed, is a decimal number."""
    return F.coalesce(F.trim(field).rlike(f"\\A{NUMBER_PATTERN}\\z"), F.lit(False))


def to_double(field: Column) -> Column:
    """The field as a double; null when it is not a number."""
    return F.when(is_number(field), F.trim(field).try_cast("double"))


# The same test as one pattern over fields joined by U+0001, spaces allowed
# around each number: one regular-expression match per line instead of one
# per field.
_SEP = "\u0001"


def all_numbers(fields: Column, width: int) -> Column:
    """True when the array holds exactly ``width`` elements and all are numbers."""
    item = f" *{NUMBER_PATTERN} *"
    pattern = f"\\A{item}(?:{_SEP}{item}){{{width - 1}}}\\z"
    return F.coalesce(F.array_join(fields, "\u0001").rlike(pattern) & (F.size(fields) == width), F.lit(False))


def doubles_at(fields: Column, *runs: range) -> Column:
    """An array of the fields at ``runs`` of positions (zero-based), cast to
    double; spaces around a number don't matter.

    The array is cast as a whole, which generated code does in a short loop.
    Casts written out for each position make methods longer than the 8000
    bytes up to which the JVM compiles them."""
    return F.concat(*[F.slice(fields, run.start + 1, len(run)) for run in runs]).try_cast("array<double>")
