"""Text jobs: white-space cleanup, truncation, path pieces, log lines, digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any white space, Unicode-aware, including the ASCII separator controls that
# Python's str.isspace() also counts.
WHITESPACE_RUN = r"(?U)[\s\x{1C}-\x{1F}]+"


def collapse_whitespace(text: Column) -> Column:
    """Each run of white space becomes one space; leading and trailing removed."""
    return F.regexp_replace(F.regexp_replace(text, WHITESPACE_RUN, " "), r"^ | $", "")


def truncate_marked(text: Column, limit: int = 40, keep: int = 38, marker: str = "..") -> Column:
    """Text longer than ``limit`` characters becomes its first ``keep`` plus ``marker``."""
    return F.when(F.length(text) > limit, F.concat(F.substring(text, 1, keep), F.lit(marker))).otherwise(text)


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing white space (newlines and tabs too, unlike ``trim``)."""
    return F.regexp_replace(text, r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$", "")


def url_path_segments(url: Column) -> Column:
    """Array of the '/'-separated parts of a URL after scheme and host."""
    path = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/?", "")
    return F.split(path, "/")


def segment(parts: Column, index: int) -> Column:
    """Zero-based element; negative counts from the end; null when out of range."""
    if index >= 0:
        return F.get(parts, F.lit(index))
    return F.get(parts, F.size(parts) + F.lit(index))


def after_marker(parts: Column, marker: str) -> Column:
    """The element right after the first element equal to ``marker``; null when
    the marker is absent or last."""
    pos = F.array_position(parts, F.lit(marker))  # 1-based, 0 when absent
    return F.when(pos > 0, F.get(parts, pos.cast("int")))


def digest(data: Column, algorithm: str) -> Column:
    """Lower-case hex digest of the UTF-8 bytes: md5, sha256, sha384 or sha512.

    An unknown algorithm raises instead of producing nulls.
    """
    alg = algorithm.lower()
    if alg == "md5":
        return F.md5(data)
    bits = {"sha256": 256, "sha384": 384, "sha512": 512}.get(alg)
    if bits is None:
        raise ValueError(f"unsupported digest algorithm {algorithm!r}; use md5, sha256, sha384 or sha512")
    return F.sha2(data, bits)


def double_text(d: Column) -> Column:
    """Shortest text that reads back to the same double, with '.0' on whole
    numbers: plain decimals for magnitudes in [1e-4, 1e16) (``8.0``, ``0.5``,
    ``12345678.9``), ``1e+16`` / ``1.5e-05`` style outside, ``nan`` / ``inf``.

    The digits come from the fewest significant digits (15 to 17 for normal
    doubles) whose text casts back to the same double: the shortest round trip.
    """
    # Normal doubles carry at least 15 exact digits, so the search starts at
    # 15; subnormal ones (below 2.2e-308) have fewer and start at 1.
    def search(precisions):
        expr = None
        for p in precisions[:-1]:
            text = F.format_string(f"%.{p - 1}e", d)
            expr = F.when(text.cast("double") == d, text) if expr is None else expr.when(text.cast("double") == d, text)
        return expr.otherwise(F.format_string(f"%.{precisions[-1] - 1}e", d))

    sci = F.when(F.abs(d) < 2.2250738585072014e-308, search(list(range(1, 18)))).otherwise(search([15, 16, 17]))
    mantissa = F.regexp_replace(F.regexp_replace(F.regexp_extract(sci, r"^(-?[0-9.]+)e", 1), "0+$", ""), r"\.$", "")
    exponent = F.regexp_extract(sci, r"e([-+][0-9]+)$", 1)
    plain = F.regexp_replace(F.regexp_replace(sci.cast("decimal(38,21)").cast("string"), "0+$", ""), r"\.$", ".0")
    # Fast path: the JVM's own text, when it has no exponent and at most 15
    # significant digits, is already the shortest round trip.
    java = d.cast("string")
    digits = F.length(F.regexp_replace(F.regexp_replace(java, "[-.]", ""), "^0+", ""))
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(~java.contains("E") & ~java.contains("N") & ~java.contains("I") & (digits <= 15), java)
            .when(F.isnan(d), F.lit("nan"))
            .when(d == float("inf"), F.lit("inf"))
            .when(d == float("-inf"), F.lit("-inf"))
            .when(d == 0, d.cast("string"))
            .when(exponent.cast("int").between(-4, 15), plain)
            .otherwise(F.concat(mantissa, F.lit("e"), exponent)))
