"""Cloud resources in weekly snapshots: time normalisation, link and text
cleanup, quotas, nested filters and projections, leaf flattening, snapshot
merges and diffs, member and label updates, and per-project roll-ups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.functions.text import collapse_whitespace, truncate_marked
from gleaner.functions.times import parse_rfc3339
from gleaner.operators import columns, nested
from gleaner.operators.edits import list_edits
from gleaner.operators.reconcile import diff_records, enrich_by_key, nest_children
from gleaner.operators.word_index import Search, search_words, write_word_index
from gleaner.session import work_dir
from gleaner.sources.tables import read_table

CURRENT_SNAPSHOT = "2026-12-08"
PREVIOUS_SNAPSHOT = "2026-12-01"
DEFAULT_AS_OF = "2026-12-08T00:00:00Z"
KEYS = ["resource_id", "snapshot_date"]


def resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud resources of every snapshot."""
    return read_table(spark, data_dir, "resources")


def snapshot(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """Resources of one snapshot date (pushed to the scan as a filter)."""
    return resources(spark, data_dir).filter(F.col("snapshot_date") == F.lit(day).cast("date"))


def normalize_times(df: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Add ``valid``, ``create_utc``, ``create_epoch_us``, ``create_minute``,
    ``expire_utc`` (creation + ttl) and ``expired`` (expiry strictly before
    ``as_of``; false without a ttl; null with a ttl but an invalid time)."""
    out = columns.normalize_rfc3339(df, "create_time", as_of, "ttl_seconds", prefix="_t_")
    return out.withColumnsRenamed({"_t_valid": "valid", "_t_utc": "create_utc", "_t_epoch_us": "create_epoch_us",
                                   "_t_minute": "create_minute", "_t_expire_utc": "expire_utc",
                                   "_t_expired": "expired"})


def resource_time_normalize(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Zoned creation times as UTC instant, epoch micros and minute text, with
    the expiry derived from the time-to-live."""
    df = normalize_times(resources(spark, data_dir), as_of)
    return df.select(*KEYS, "valid", "create_utc", "create_epoch_us", "create_minute", "expire_utc", "expired")


_DUCK_RFC3339 = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$'"
_DUCK_CREATED = f"(CASE WHEN regexp_full_match(create_time, {_DUCK_RFC3339}) THEN try_cast(create_time AS TIMESTAMPTZ) END)"

TIME_NORMALIZE_SQL = f"""
WITH t AS (SELECT resource_id, snapshot_date, ttl_seconds, {_DUCK_CREATED} AS c FROM resources)
SELECT resource_id, snapshot_date, c IS NOT NULL AS valid, c AS create_utc, epoch_us(c) AS create_epoch_us,
       strftime(timezone('UTC', c), '%Y-%m-%dT%H:%MZ') AS create_minute,
       c + to_seconds(ttl_seconds) AS expire_utc,
       CASE WHEN ttl_seconds IS NULL THEN false WHEN c IS NULL THEN NULL
            ELSE c + to_seconds(ttl_seconds) < TIMESTAMPTZ '2026-12-08 00:00:00+00' END AS expired
FROM t
"""


LINK_PARTS = {"basename": ("segment", -1), "first_segment": ("segment", 0), "kind_segment": ("segment", -2),
              "project": ("after", "projects"), "zone": ("after", "zones")}


def resource_link_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Self links decomposed: basename, first and second-to-last segments, and
    the values after the ``projects`` and ``zones`` markers."""
    out = columns.split_paths(resources(spark, data_dir).select(*KEYS, "self_link"), "self_link", LINK_PARTS)
    return out.select(*KEYS, *LINK_PARTS)


LINK_SPLIT_SQL = """
WITH s AS (SELECT resource_id, snapshot_date,
                  string_split(regexp_replace(self_link, '^[A-Za-z][A-Za-z0-9+.-]*://[^/]*/?', ''), '/') AS p
           FROM resources)
SELECT resource_id, snapshot_date, p[len(p)] AS basename, p[1] AS first_segment,
       CASE WHEN len(p) >= 2 THEN p[len(p) - 1] END AS kind_segment,
       CASE WHEN list_position(p, 'projects') > 0 THEN p[list_position(p, 'projects') + 1] END AS project,
       CASE WHEN list_position(p, 'zones') > 0 THEN p[list_position(p, 'zones') + 1] END AS zone
FROM s
"""


def resource_description_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions with white space collapsed and text over 40 characters cut
    to 38 plus '..'."""
    return resources(spark, data_dir).select(
        *KEYS, truncate_marked(collapse_whitespace(F.col("description"))).alias("short_description"))


_DUCK_SPACE = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

DESCRIPTION_REWRITE_SQL = f"""
WITH c AS (SELECT resource_id, snapshot_date,
                  regexp_replace(regexp_replace(description, '{_DUCK_SPACE}', ' ', 'g'), '^ | $', '', 'g') AS d
           FROM resources)
SELECT resource_id, snapshot_date, CASE WHEN length(d) > 40 THEN substring(d, 1, 38) || '..' ELSE d END AS short_description
FROM c
"""


def resource_memory_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Memory in gibibytes (mebibytes / 1024), rounded half away from zero to 2 places."""
    return columns.scale_units(resources(spark, data_dir).select(*KEYS, "memory_mb"), "memory_mb", "MiB", "GiB", 2,
                               out="memory_gib").drop("memory_mb")


MEMORY_UNITS_SQL = "SELECT resource_id, snapshot_date, round(memory_mb / 1024.0, 2) AS memory_gib FROM resources"


def resource_quotas(df: DataFrame) -> DataFrame:
    """One row per non-null quota element with its zero-based position."""
    return nested.explode_path(df, "quotas", ["metric", "limit", "usage"], ["resource_id", "snapshot_date", "project"])


def quota_pressure_report(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Quotas of current resources used to at least ``threshold`` of a real limit."""
    q = resource_quotas(snapshot(spark, data_dir, CURRENT_SNAPSHOT))
    q = q.filter((F.col("limit") > 0) & F.col("usage").isNotNull()).withColumn("ratio", F.col("usage") / F.col("limit"))
    return q.filter(F.col("ratio") >= threshold).select(
        "resource_id", "position", "project", "metric", "usage", "limit", "ratio")


QUOTA_PRESSURE_SQL = """
WITH q AS (SELECT resource_id, project, unnest(quotas) AS q, unnest(generate_series(0, len(quotas) - 1)) AS position
           FROM resources WHERE snapshot_date = DATE '2026-12-08' AND len(quotas) > 0)
SELECT resource_id, position::INTEGER AS position, project, q.metric, q.usage, q."limit", q.usage / q."limit" AS ratio
FROM q WHERE q IS NOT NULL AND q."limit" > 0 AND q.usage IS NOT NULL AND q.usage / q."limit" >= 0.8
"""


def expired_resources_by_project(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per project: current resources, how many expired, how many have unusable creation times."""
    df = normalize_times(snapshot(spark, data_dir, CURRENT_SNAPSHOT), as_of)
    return df.groupBy("project").agg(
        F.count(F.lit(1)).alias("n_resources"),
        F.count_if(F.coalesce(F.col("expired"), F.lit(False))).alias("n_expired"),
        F.count_if(~F.col("valid")).alias("n_bad_time"))


EXPIRED_BY_PROJECT_SQL = f"""
WITH t AS (SELECT project, ttl_seconds, {_DUCK_CREATED} AS c FROM resources WHERE snapshot_date = DATE '2026-12-08')
SELECT project, count(*) AS n_resources,
       count(*) FILTER (WHERE ttl_seconds IS NOT NULL AND c IS NOT NULL
                        AND c + to_seconds(ttl_seconds) < TIMESTAMPTZ '2026-12-08 00:00:00+00') AS n_expired,
       count(*) FILTER (WHERE c IS NULL) AS n_bad_time
FROM t GROUP BY project
"""


def resource_nested_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running resources in a ``north-`` zone labelled env=prod whose
    description does not mention 'signal' (any case)."""
    df = resources(spark, data_dir)
    predicate = ((F.col("status") == "RUNNING")
                 & F.exists("zones", lambda z: z.isNotNull() & z.startswith("north-"))
                 & F.exists("labels", lambda l: (l["key"] == "env") & (l["value"] == "prod"))
                 & ~F.coalesce(F.lower(F.col("description")).contains("signal"), F.lit(False)))
    return df.filter(F.coalesce(predicate, F.lit(False))).select(*KEYS, "name")


NESTED_FILTER_SQL = """
SELECT resource_id, snapshot_date, name FROM resources
WHERE status = 'RUNNING'
  AND len(list_filter(coalesce(zones, []), lambda z: starts_with(z, 'north-'))) > 0
  AND len(list_filter(coalesce(labels, []), lambda l: l.key = 'env' AND l.value = 'prod')) > 0
  AND NOT coalesce(contains(lower(description), 'signal'), false)
"""

DEFAULT_PROJECTION = {"first_metric": "quotas[0].metric", "first_limit": "quotas[0].limit",
                      "second_zone": "zones[1]"}


def resource_field_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested fields picked by path and relabelled; out-of-range gives null."""
    paths = {"name": "name", **DEFAULT_PROJECTION, "team": nested.entry_value(F.col("labels"), "team")}
    return nested.project_paths(resources(spark, data_dir), paths, KEYS)


FIELD_PROJECTION_SQL = """
SELECT resource_id, snapshot_date, name, quotas[1].metric AS first_metric, quotas[1]."limit" AS first_limit,
       zones[2] AS second_zone, list_filter(labels, lambda l: l.key = 'team')[1].value AS team
FROM resources
"""


def quota_path_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per value on ``quotas[].usage`` with the resource key kept."""
    return nested.explode_path(resources(spark, data_dir), "quotas", ["metric", "usage"], KEYS)


QUOTA_EXPLODE_SQL = """
WITH q AS (SELECT resource_id, snapshot_date, unnest(quotas) AS q, unnest(generate_series(0, len(quotas) - 1)) AS position
           FROM resources WHERE len(quotas) > 0)
SELECT resource_id, snapshot_date, position::INTEGER AS position, q.metric, q.usage FROM q WHERE q IS NOT NULL
"""


def resource_leaf_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leaf of every resource as (key, path, value) rows."""
    return nested.flatten_leaves(resources(spark, data_dir), KEYS)


def _leaf_sql() -> str:
    scalars = ["name", "project", "kind", "status", "create_time", "ttl_seconds", "memory_mb", "self_link", "description"]
    parts = [f"SELECT resource_id, snapshot_date, '{c}' AS path, {c}::VARCHAR AS value FROM resources" for c in scalars]
    for arr in ("zones", "members"):
        parts.append(f"SELECT resource_id, snapshot_date, '{arr}[' || (i - 1) || ']', {arr}[i] FROM resources, "
                     f"LATERAL (SELECT unnest(generate_series(1, len({arr}))) AS i) WHERE len({arr}) > 0")
    for arr, fields in (("quotas", ("metric", "limit", "usage")), ("labels", ("key", "value"))):
        for f in fields:
            parts.append(f"SELECT resource_id, snapshot_date, '{arr}[' || (i - 1) || '].{f}', {arr}[i].\"{f}\"::VARCHAR "
                         f"FROM resources, LATERAL (SELECT unnest(generate_series(1, len({arr}))) AS i) WHERE len({arr}) > 0")
    return "\nUNION ALL\n".join(parts)


LEAF_FLATTEN_SQL = _leaf_sql()

ENRICH_FIELDS = ("description", "memory_mb")


def resource_snapshot_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newer snapshot merged with the older by resource_id: unmatched rows
    pass through; matches keep the newer row but take description and
    memory_mb from the older record when it has them."""
    cols = ["resource_id", "snapshot_date", "name", "status", "description", "memory_mb"]
    left = snapshot(spark, data_dir, CURRENT_SNAPSHOT).select(*cols)
    right = snapshot(spark, data_dir, PREVIOUS_SNAPSHOT).select(*cols)
    return enrich_by_key(left, right, "resource_id", ENRICH_FIELDS, cols).select("resource_id", "side", *cols[1:])


SNAPSHOT_ENRICH_SQL = """
WITH l AS (SELECT * FROM resources WHERE snapshot_date = DATE '2026-12-08'),
     r AS (SELECT * FROM resources WHERE snapshot_date = DATE '2026-12-01')
SELECT coalesce(l.resource_id, r.resource_id) AS resource_id,
       CASE WHEN l.resource_id IS NOT NULL AND r.resource_id IS NOT NULL THEN 'both'
            WHEN l.resource_id IS NOT NULL THEN 'left' ELSE 'right' END AS side,
       CASE WHEN l.resource_id IS NOT NULL THEN l.snapshot_date ELSE r.snapshot_date END AS snapshot_date,
       CASE WHEN l.resource_id IS NOT NULL THEN l.name ELSE r.name END AS name,
       CASE WHEN l.resource_id IS NOT NULL THEN l.status ELSE r.status END AS status,
       CASE WHEN l.resource_id IS NULL THEN r.description
            WHEN r.resource_id IS NOT NULL AND r.description IS NOT NULL AND r.description <> '' THEN r.description
            ELSE l.description END AS description,
       CASE WHEN l.resource_id IS NULL THEN r.memory_mb
            WHEN r.resource_id IS NOT NULL AND r.memory_mb IS NOT NULL THEN r.memory_mb
            ELSE l.memory_mb END AS memory_mb
FROM l FULL OUTER JOIN r ON l.resource_id = r.resource_id
"""


def resource_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed fields (old and new as JSON), added and removed resources
    between the previous and the current snapshot."""
    before = snapshot(spark, data_dir, PREVIOUS_SNAPSHOT)
    after = snapshot(spark, data_dir, CURRENT_SNAPSHOT)
    cols = [c for c in before.columns if c not in KEYS]
    return diff_records(before, after, "resource_id", cols)


def resource_operations_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current resource with the sorted (op_id, op_type, status) list of
    operations that targeted it, and their count."""
    parents = snapshot(spark, data_dir, CURRENT_SNAPSHOT).select("resource_id", "name")
    ops = read_table(spark, data_dir, "operations").select("target", "op_id", "op_type", "status")
    out = nest_children(parents, ops, "name", "target", ["op_id", "op_type", "status"],
                        out="operations", count_out="n_operations")
    return out.select("resource_id", "name", "n_operations", "operations")


OPERATIONS_NESTED_SQL = """
SELECT r.resource_id, r.name, count(o.op_id) AS n_operations,
       coalesce(list({'op_id': o.op_id, 'op_type': o.op_type, 'status': o.status} ORDER BY o.op_id)
                FILTER (WHERE o.op_id IS NOT NULL), []) AS operations
FROM resources r LEFT JOIN operations o ON o.target = r.name
WHERE r.snapshot_date = DATE '2026-12-08' GROUP BY r.resource_id, r.name
"""

DEFAULT_MEMBER_ADD = ("group:sre@corp.example",)
DEFAULT_MEMBER_REMOVE = ("user:u0001@corp.example",)


def resource_member_update(spark: SparkSession, data_dir: str, add: Sequence[str] = DEFAULT_MEMBER_ADD,
                           remove: Sequence[str] = DEFAULT_MEMBER_REMOVE) -> DataFrame:
    """Member lists with principals added and removed, de-duplicated and sorted."""
    return resources(spark, data_dir).select(*KEYS, nested.update_members(F.col("members"), add, remove).alias("members"))


MEMBER_UPDATE_SQL = """
SELECT resource_id, snapshot_date,
       list_sort(list_distinct(list_filter(list_concat(coalesce(members, []), ['group:sre@corp.example']),
                 lambda x: x IS NOT NULL AND x <> 'user:u0001@corp.example'))) AS members
FROM resources
"""

DEFAULT_LABEL_UPDATES = {"tier": "gold", "env": "prod"}
DEFAULT_LABEL_REMOVALS = ("owner", "tier")


def resource_label_update(spark: SparkSession, data_dir: str,
                          updates: Mapping[str, str] = DEFAULT_LABEL_UPDATES,
                          removes: Sequence[str] = DEFAULT_LABEL_REMOVALS) -> DataFrame:
    """Labels with keys upserted and removed (removal wins), sorted by key."""
    return resources(spark, data_dir).select(
        *KEYS, nested.update_labels(F.col("labels"), updates, removes).alias("labels"))


LABEL_UPDATE_SQL = """
SELECT resource_id, snapshot_date,
       list_sort(list_concat(list_filter(coalesce(labels, []), lambda l: l.key NOT IN ('tier', 'env', 'owner')),
                             [{'key': 'env', 'value': 'prod'}])) AS labels
FROM resources
"""


def resource_array_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated fields reduced to columns: zone count and list, busiest quota
    metric, and the sorted label keys."""
    zones = nested.non_null(F.col("zones"))
    keys = F.array_sort(F.transform(F.coalesce(F.col("labels"), F.array()), lambda l: l["key"]))
    return resources(spark, data_dir).select(
        *KEYS, F.size(zones).cast("int").alias("n_zones"), F.array_join(zones, ",").alias("zone_list"),
        nested.top_by(F.col("quotas"), "usage", "metric").alias("top_metric"),
        F.array_join(keys, ",").alias("label_keys"))


ARRAY_SUMMARY_SQL = """
SELECT resource_id, snapshot_date,
       len(list_filter(coalesce(zones, []), lambda z: z IS NOT NULL))::INTEGER AS n_zones,
       array_to_string(list_filter(coalesce(zones, []), lambda z: z IS NOT NULL), ',') AS zone_list,
       list_sort(list_transform(list_filter(coalesce(quotas, []), lambda q: q IS NOT NULL AND q.usage IS NOT NULL),
                                lambda q: {'neg': -q.usage, 'metric': q.metric}))[1].metric AS top_metric,
       array_to_string(list_sort(list_transform(coalesce(labels, []), lambda l: l.key)), ',') AS label_keys
FROM resources
"""


def resource_element_edits(spark: SparkSession, data_dir: str, before: str = PREVIOUS_SNAPSHOT, after: str = CURRENT_SNAPSHOT) -> DataFrame:
    """What changed inside each resource between two snapshots: per list, and for
    the description per line, the fewest removals and additions."""
    def lists(day: str, side: str) -> DataFrame:
        once = snapshot(spark, data_dir, day).dropDuplicates(["resource_id"])
        # Elements are compared, and shown, as JSON texts.
        as_json = lambda values: F.coalesce(F.transform(values, lambda v: F.regexp_extract(
            F.to_json(F.array(v), {"ignoreNullFields": "false"}), r"(?s)\A\[(.*)\]\z", 1)), F.array().cast("array<string>"))
        fields = {name: F.col(name) for name in ("zones", "quotas", "labels", "members")} | {"description": F.split("description", "\n")}
        named = F.array(*[F.struct(F.lit(name).alias("field"), as_json(values).alias(side)) for name, values in fields.items()])
        return once.select("resource_id", F.inline(named))

    both = lists(before, "old").join(lists(after, "new"), ["resource_id", "field"])
    return list_edits(both, ["resource_id", "field"], "old", "new")


DEFAULT_SEARCHES = [Search(1, all=["prod"], any=["payments", "web"], none=["gold"]), Search(2, all=["running", "north"])]


def resource_word_search(spark: SparkSession, data_dir: str, searches: list[Search] = DEFAULT_SEARCHES) -> DataFrame:
    """Resources that hold the words searched for in any field, and in which
    fields. Builds the word index first; keep it to search again."""
    path = work_dir(spark, "resource-words")
    write_word_index(resources(spark, data_dir), KEYS, path)
    return search_words(spark.read.parquet(f"{path}/words"), spark.read.parquet(f"{path}/rows"), KEYS, searches)


def access_review(spark: SparkSession, data_dir: str, before: str = PREVIOUS_SNAPSHOT, after: str = CURRENT_SNAPSHOT) -> DataFrame:
    """Per principal: the resources and projects it can reach now, access gained
    and lost since the snapshot before, access it never used, and when it was
    last active."""
    def access(day: str, is_now: bool) -> DataFrame:
        once = snapshot(spark, data_dir, day).select("resource_id", "name", "project", F.explode("members").alias("principal"))
        return once.filter("principal is not null").withColumn("is_now", F.lit(is_now))

    now = lambda column: F.max(F.when(F.col("is_now"), F.col(column))).alias(column)
    held = (access(before, False).union(access(after, True)).groupBy("principal", "resource_id")
            .agg(F.max("is_now").alias("has"), F.max(~F.col("is_now")).alias("had"), now("name"), now("project")))
    done = read_table(spark, data_dir, "operations").select("principal", F.col("target").alias("name"), "start_time")
    used = done.select("principal", "name").distinct().withColumn("is_used", F.lit(True))
    active = done.groupBy("principal").agg(F.max(parse_rfc3339(F.col("start_time"))).alias("last_active"))
    return (held.join(used, ["principal", "name"], "left").groupBy("principal")
            .agg(F.count_if("has").alias("n_resources"), F.count_distinct("project").alias("n_projects"),
                 F.count_if(F.col("has") & ~F.col("had")).alias("n_gained"), F.count_if(F.col("had") & ~F.col("has")).alias("n_lost"),
                 F.count_if(F.col("has") & F.col("is_used").isNull()).alias("n_unused"))
            .join(active, "principal", "left"))


ACCESS_REVIEW_SQL = f"""
WITH a AS (SELECT DISTINCT snapshot_date, resource_id, name, project, unnest(members) AS principal FROM resources),
     n AS (SELECT * FROM a WHERE snapshot_date = DATE '2026-12-08' AND principal IS NOT NULL),
     b AS (SELECT * FROM a WHERE snapshot_date = DATE '2026-12-01' AND principal IS NOT NULL),
     o AS (SELECT principal, target, {_DUCK_CREATED.replace("create_time", "start_time")} AS t FROM operations)
SELECT p.principal, (SELECT count(*) FROM n WHERE n.principal = p.principal) AS n_resources,
       (SELECT count(DISTINCT project) FROM n WHERE n.principal = p.principal) AS n_projects,
       (SELECT count(*) FROM n ANTI JOIN b USING (principal, resource_id) WHERE n.principal = p.principal) AS n_gained,
       (SELECT count(*) FROM b ANTI JOIN n USING (principal, resource_id) WHERE b.principal = p.principal) AS n_lost,
       (SELECT count(*) FROM n WHERE n.principal = p.principal
        AND NOT EXISTS (SELECT 1 FROM o WHERE o.principal = n.principal AND o.target = n.name)) AS n_unused,
       (SELECT max(t) FROM o WHERE o.principal = p.principal) AS last_active
FROM (SELECT principal FROM n UNION SELECT principal FROM b) p
"""
