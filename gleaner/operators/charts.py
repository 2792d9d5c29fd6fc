"""Chart data and chart selections, computed where the data lives.

A dashboard ships only chart-sized results: an aggregate per category, the
points of one series, or the rows inside a selection. Selections that the
browser used to resolve (box, lasso, hover, shift-click) become predicates and
joins over the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleaner.operators.ordering import ordered_index
from gleaner.session import broadcast_if_small


def usable(c: Column) -> Column:
    """Non-null and not NaN."""
    return c.isNotNull() & ~F.isnan(c)


def group_avg(df: DataFrame, by: str, measure: str, out: str = "mean_value",
              count_out: str | None = "n_values") -> DataFrame:
    """Unweighted mean of ``measure`` per ``by`` value (null is its own group).

    Null and NaN measures are left out of both the mean and the count; a group
    whose measures are all missing has a null mean. Plans as a partial
    (map-side) plus final hash aggregate, so only one row per group and task
    crosses the shuffle.
    """
    m = F.col(measure).cast("double")
    m = F.when(usable(m), m)
    aggs = [F.avg(m).alias(out)]
    if count_out:
        aggs.append(F.count(m).alias(count_out))
    return df.groupBy(by).agg(*aggs)


def line_series(df: DataFrame, x: str, y: str, order_by: Sequence[str] | None = None) -> DataFrame:
    """The (x, y) points of a line chart, no aggregation, ordered by ``order_by`` (default x)."""
    return df.select(x, y).orderBy(*(order_by or [x]))


def scatter_series(df: DataFrame, x: str, y: str, color: str, custom: Sequence[str],
                   order_by: Sequence[Column]) -> DataFrame:
    """Scatter points split into one series per ``color`` value.

    Output: ``series``, ``point_index`` (from 0 within the series, in
    ``order_by`` order), ``x``, ``y`` and the ``custom`` columns carried with
    each point. Positions come from :func:`ordered_index`, so one large series
    is numbered by many tasks.
    """
    pts = df.select(F.col(color).alias("series"), F.col(x).alias("x"), F.col(y).alias("y"), *custom)
    indexed = ordered_index(pts, order_by, ["series"], out="point_index")
    return indexed.select("series", F.col("point_index").cast("int").alias("point_index"), "x", "y", *custom)


def select_box(df: DataFrame, x: str, y: str, x_range: tuple[float, float] | None = None,
               y_range: tuple[float, float] | None = None) -> DataFrame:
    """Rows inside a rectangle; bounds inclusive; an omitted range is unbounded.

    A null or NaN coordinate on a bounded axis is never selected. The range
    tests are plain comparisons, so they reach the Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    for c, rng in ((x, x_range), (y, y_range)):
        if rng is not None:
            lo, hi = rng
            cond = cond & usable(F.col(c)) & (F.col(c) >= F.lit(float(lo))) & (F.col(c) <= F.lit(float(hi)))
    return df.filter(cond)


def in_polygon(px: Column, py: Column, polygon: Sequence[tuple[float, float]]) -> Column:
    """Even-odd rule: True when the point lies inside the implicitly closed polygon.

    An edge (a, b) is crossed when ``(a.y > py) != (b.y > py)`` and
    ``px < a.x + (py - a.y) * (b.x - a.x) / (b.y - a.y)``; the point is inside
    when the number of crossed edges is odd. The edge loop is unrolled into one
    JVM expression (no UDF); null or NaN coordinates are never inside.
    """
    pts = [(float(a), float(b)) for a, b in polygon]
    if len(pts) < 3:
        return F.lit(False)
    terms = []
    for i, (ax, ay) in enumerate(pts):
        bx, by = pts[(i + 1) % len(pts)]
        if ay == by:
            continue  # A horizontal edge never satisfies the first test.
        crosses = ((F.lit(ay) > py) != (F.lit(by) > py)) & (
            px < F.lit(ax) + (py - F.lit(ay)) * F.lit(bx - ax) / F.lit(by - ay))
        terms.append(F.when(crosses, 1).otherwise(0))
    if not terms:
        return F.lit(False)
    parity = reduce(lambda a, b: a + b, terms) % 2 == 1
    return usable(px) & usable(py) & parity


def select_lasso(df: DataFrame, x: str, y: str, polygon: Sequence[tuple[float, float]]) -> DataFrame:
    """Rows whose (x, y) lies inside ``polygon``; a bounding-box test runs first
    (and is pushed to the scan), then the crossing-parity test."""
    xs = [p[0] for p in polygon]
    ys = [p[1] for p in polygon]
    box = (F.col(x) >= min(xs)) & (F.col(x) <= max(xs)) & (F.col(y) >= min(ys)) & (F.col(y) <= max(ys))
    return df.filter(box).filter(in_polygon(F.col(x), F.col(y), polygon))


def nearest_points(df: DataFrame, probes: DataFrame, x: str, y: str, keys: Sequence[str],
                   radius: float, probe_key: str = "probe_id", px: str = "px", py: str = "py",
                   broadcast_probes: bool = True) -> DataFrame:
    """For each probe, the nearest point within ``radius`` (Euclidean, data units).

    Ties in distance go to the smallest ``keys``. Points and probes meet by an
    equi-join on grid cells of side ``radius``: each probe looks at the 3x3
    cells around its own, which contain every point within ``radius``. No
    cross join; the probe side (nine cells per probe) is broadcast after a
    size check, so the points are never shuffled for a short probe list.
    Output: probe key, ``keys`` and ``distance``; null when nothing is in range.
    """
    r = float(radius)
    if not r > 0:
        raise ValueError("radius must be a positive number of data units")
    pts = df.filter(usable(F.col(x)) & usable(F.col(y))).select(
        *keys, F.col(x).alias("_x"), F.col(y).alias("_y"),
        F.floor(F.col(x) / r).alias("_cx"), F.floor(F.col(y) / r).alias("_cy"))
    offsets = F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy"))
                        for i in (-1, 0, 1) for j in (-1, 0, 1)])
    cells = probes.select(F.col(probe_key), F.col(px).alias("_px"), F.col(py).alias("_py"),
                          F.explode(offsets).alias("_o")).select(
        probe_key, "_px", "_py",
        (F.floor(F.col("_px") / r) + F.col("_o.dx")).alias("_cx"),
        (F.floor(F.col("_py") / r) + F.col("_o.dy")).alias("_cy"))
    near = (pts.join(broadcast_if_small(cells) if broadcast_probes else cells, ["_cx", "_cy"])
            .withColumn("distance", F.sqrt((F.col("_x") - F.col("_px")) * (F.col("_x") - F.col("_px"))
                                           + (F.col("_y") - F.col("_py")) * (F.col("_y") - F.col("_py"))))
            .filter(F.col("distance") <= r))
    best = near.groupBy(probe_key).agg(F.min_by(
        F.struct(*keys, "distance"), F.struct("distance", *keys)).alias("_b"))
    return (probes.select(probe_key).distinct().join(best, probe_key, "left")
            .select(probe_key, *[F.col(f"_b.{k}").alias(k) for k in keys], F.col("_b.distance").alias("distance")))


def toggle_where(df: DataFrame, current: Column, clicked: Column, keys: Sequence[str]) -> DataFrame:
    """Shift-click toggle of rows of one table: the keys that have rows meeting
    ``current`` or rows meeting ``clicked``, but not both, each once.

    One scan and one aggregate per key; a null condition counts as not met.
    """
    met = df.select(*keys, F.coalesce(current, F.lit(False)).alias("_current"), F.coalesce(clicked, F.lit(False)).alias("_clicked"))
    return (met.filter("_current or _clicked").groupBy(*keys)
            .agg(F.bool_or("_current").alias("_current"), F.bool_or("_clicked").alias("_clicked"))
            .filter("_current != _clicked").select(*keys))


def toggle_selection(current: DataFrame, clicked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shift-click toggle: keys in exactly one of the two tables (symmetric
    difference), each once; each table is read once."""
    both = (current.select(*keys, F.lit(True).alias("_selected"))
            .unionByName(clicked.select(*keys, F.lit(False).alias("_selected"))))
    return toggle_where(both, F.col("_selected"), ~F.col("_selected"), keys)
