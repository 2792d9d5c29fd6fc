"""Column jobs: add or replace columns of a whole table with built-in
expressions (no per-row Python). Each takes and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.functions.text import after_marker, segment, url_path_segments
from gleaner.functions.times import (duration_label, parse_local_datetime, parse_rfc3339, utc_text,
                                     whole_seconds_between)

Step = Callable[[Column], Column]


def parse_timestamps(df: DataFrame, cols: Sequence[str], errors: str = "raise") -> DataFrame:
    """Convert the listed columns that exist to ``timestamp_ntz``; others are skipped.

    Null and blank text stay null. With ``errors='raise'`` a malformed value
    fails the job (as a strict conversion should); with ``errors='null'`` it
    becomes null.
    """
    if errors not in ("raise", "null"):
        raise ValueError("errors must be 'raise' or 'null'")
    present = [c for c in cols if c in df.columns]
    out = {}
    for c in present:
        text = F.col(f"`{c}`")
        blank = text.isNull() | (F.trim(text) == "")
        if errors == "null":
            out[c] = F.when(~blank, parse_local_datetime(text))
        else:
            parsed = parse_local_datetime(text)
            out[c] = F.when(blank, F.lit(None).cast("timestamp_ntz")).when(parsed.isNotNull(), parsed).otherwise(
                F.raise_error(F.concat(F.lit(f"unparseable timestamp in {c}: "), text)).cast("timestamp_ntz"))
    return df.withColumns(out) if out else df


def derive_year(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add the calendar year of ``col`` as ``out`` (int, null-preserving) when ``col`` exists."""
    if col not in df.columns:
        return df
    return df.withColumn(out, F.year(F.col(f"`{col}`")))


def normalize_rfc3339(df: DataFrame, col: str, as_of: str, ttl: str | None = None,
                      prefix: str = "") -> DataFrame:
    """Zoned RFC 3339 text to ``valid``, ``utc`` instant, ``epoch_us``,
    ``minute`` text (``YYYY-MM-DDTHH:MMZ``) and, with a ttl column (seconds),
    ``expire_utc`` and ``expired`` (strictly before ``as_of``; false without a
    ttl; null with a ttl but an invalid time). Names get ``prefix``."""
    t = parse_rfc3339(F.col(f"`{col}`"))
    cols = {f"{prefix}valid": t.isNotNull(), f"{prefix}utc": t, f"{prefix}epoch_us": F.unix_micros(t),
            f"{prefix}minute": utc_text(t, "yyyy-MM-dd'T'HH:mm'Z'")}
    if ttl is not None:
        expire = F.timestamp_micros(F.unix_micros(t) + F.col(ttl) * F.lit(1_000_000))
        cols[f"{prefix}expire_utc"] = expire
        cols[f"{prefix}expired"] = (F.when(F.col(ttl).isNull(), F.lit(False))
                                    .when(t.isNull(), F.lit(None).cast("boolean"))
                                    .otherwise(expire < F.lit(as_of).cast("timestamp")))
    return df.withColumns(cols)


def elapsed_time(df: DataFrame, start: str, end: str, seconds: str = "elapsed_seconds",
                 label: str = "label", zoned: bool = True) -> DataFrame:
    """Whole seconds from ``start`` to ``end`` (floored) and a readable label.

    Text columns are parsed as RFC 3339 (``zoned``) or zone-less date-times;
    timestamp columns are used as they are.
    """
    types = dict(df.dtypes)

    def instant(c: str) -> Column:
        if types[c] == "string":
            return parse_rfc3339(F.col(c)) if zoned else parse_local_datetime(F.col(c))
        return F.col(c)

    s = whole_seconds_between(instant(start), instant(end))
    return df.withColumn(seconds, s).withColumn(label, duration_label(F.col(seconds)))


def apply_steps(col: Column, steps: Sequence[Step]) -> Column:
    """Apply ``Column -> Column`` steps left to right."""
    return reduce(lambda c, f: f(c), steps, col)


def rewrite_strings(df: DataFrame, rules: Mapping[str, tuple[str, Sequence[Step]]]) -> DataFrame:
    """For each ``out: (source, steps)``, derive ``out`` from ``source`` through
    the steps (e.g. ``functions.text.collapse_whitespace``, ``truncate_marked``,
    or any regexp_replace / split / slice / array_join lambda)."""
    return df.withColumns({out: apply_steps(F.col(f"`{src}`"), steps) for out, (src, steps) in rules.items()})


def summarize_arrays(df: DataFrame, rules: Mapping[str, tuple[str, Sequence[Step]]]) -> DataFrame:
    """Reduce repeated fields to columns; same shape as :func:`rewrite_strings`
    with array steps (``size``, ``array_compact``, ``array_sort``, ``transform``,
    ``slice``, ``array_join``, ``map_keys``)."""
    return rewrite_strings(df, rules)


def classify_rows(df: DataFrame, out: str, rules: Sequence[tuple[Column, object]], default=None) -> DataFrame:
    """Derive ``out`` from ordered ``(predicate, value)`` rules; the first
    predicate that is true wins (a null predicate counts as false), else
    ``default``. Values may be literals or Columns (first-present fallbacks)."""
    if not rules:
        return df.withColumn(out, F.lit(default))
    expr = None
    for pred, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        cond = F.coalesce(pred, F.lit(False))
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return df.withColumn(out, expr.otherwise(d))


# Powers of 1024 for binary size units.
BINARY_UNITS = {"B": 0, "KiB": 1, "MiB": 2, "GiB": 3, "TiB": 4, "PiB": 5}


def scale_units(df: DataFrame, col: str, units_in: str, units_out: str, precision: int = 2,
                out: str | None = None) -> DataFrame:
    """Convert a size column between binary units and round (halves away from zero)."""
    if units_in not in BINARY_UNITS or units_out not in BINARY_UNITS:
        raise ValueError(f"units must be among {sorted(BINARY_UNITS)}")
    factor = 1024.0 ** (BINARY_UNITS[units_in] - BINARY_UNITS[units_out])
    return df.withColumn(out or col, F.round(F.col(f"`{col}`") * F.lit(factor), precision))


def update_label_map(df: DataFrame, col: str, updates: Mapping[str, str], removes: Sequence[str],
                     out: str | None = None) -> DataFrame:
    """Upsert ``updates`` into a ``map<string,string>`` (or array of key/value
    structs) column, then delete ``removes`` (removal wins); the result is the
    entries sorted by key as an array of (key, value)."""
    from gleaner.operators.nested import update_labels
    c = F.col(f"`{col}`")
    if df.schema[col].dataType.typeName() == "map":
        c = F.map_entries(c)
        c = F.transform(c, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))
    return df.withColumn(out or col, update_labels(c, updates, removes))


def split_paths(df: DataFrame, col: str, parts: Mapping[str, tuple[str, object]]) -> DataFrame:
    """Decompose a path or URL column into named pieces.

    Each part is ``("segment", i)`` (zero-based; negative counts from the end)
    or ``("after", marker)`` (the piece right after the first piece equal to
    ``marker``); ``("segment", -1)`` is the basename. Scheme and host of a URL
    are dropped first. Out-of-range pieces and absent markers give null.
    """
    pieces = url_path_segments(F.col(f"`{col}`"))
    exprs = {}
    for out, (kind, arg) in parts.items():
        if kind == "segment":
            exprs[out] = segment(pieces, int(arg))
        elif kind == "after":
            exprs[out] = after_marker(pieces, str(arg))
        else:
            raise ValueError(f"unknown path part {kind!r}; use 'segment' or 'after'")
    return df.withColumns(exprs)
