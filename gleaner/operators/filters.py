"""Row filters: equality, code prefixes, time bounds, nested predicates and
anchored pattern lists. Plain comparisons stay visible to Catalyst so they
reach the Parquet scan as pushed filters."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows equal to ``value``; nulls never match, so a cleared (None) value gives no rows."""
    if value is None:
        return df.filter(F.lit(False))
    return df.filter(F.col(col) == F.lit(value))


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Rows whose text starts with ``prefix`` (raw, case-sensitive; null never
    matches; an empty prefix keeps every non-null value). Pushed to Parquet."""
    return df.filter(F.col(col).startswith(prefix))


def filter_after(df: DataFrame, col: Column | str, ts) -> DataFrame:
    """Rows whose typed time is strictly later than ``ts``; compare times, never text."""
    c = F.col(col) if isinstance(col, str) else col
    return df.filter(c > F.lit(ts))


def filter_nested(df: DataFrame, predicate: Column) -> DataFrame:
    """Filter nested records by a predicate Column built from :mod:`gleaner.functions.nested`."""
    return df.filter(predicate)


def matches_any_at_start(text: Column, patterns: Sequence[str], skip: int = 0) -> Column:
    """True when any Java regex in ``patterns`` matches at the very start of
    ``text`` after its first ``skip`` characters. The match need not reach the
    end. No patterns means no match; null text never matches."""
    if not patterns:
        return F.lit(False)
    rest = F.substring(text, skip + 1, 1 << 30) if skip else text
    tests = [rest.rlike(f"^(?:{p})") for p in patterns]
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))


def match_any_pattern(df: DataFrame, col: Column | str, patterns: Sequence[str], skip: int = 0,
                      exclude: bool = False) -> DataFrame:
    """Keep rows matching :func:`matches_any_at_start` (or, with ``exclude``, the rest)."""
    c = F.col(col) if isinstance(col, str) else col
    hit = matches_any_at_start(c, patterns, skip)
    return df.filter(~hit if exclude else hit)
