import json

import pytest
from gleaner.plans import resources as rs


def test_snapshot_diff_against_python(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = rs.resources(spark, data_dir).collect()
    before = {r.resource_id: r.asDict(recursive=True) for r in rows if str(r.snapshot_date) == "2026-12-01"}
    after = {r.resource_id: r.asDict(recursive=True) for r in rows if str(r.snapshot_date) == "2026-12-08"}
    want = set()
    for k in set(before) | set(after):
        if k not in before:
            want.add((k, None, None, None, "added"))
        elif k not in after:
            want.add((k, None, None, None, "removed"))
        else:
            for c, v in before[k].items():
                if c in ("resource_id", "snapshot_date"):
                    continue
                if v != after[k][c]:
                    want.add((k, c, json.dumps(v, sort_keys=True), json.dumps(after[k][c], sort_keys=True), "changed"))
    got = set()
    for r in rs.resource_snapshot_diff(spark, data_dir).collect():
        old = None if r.old_value is None else json.dumps(json.loads(r.old_value), sort_keys=True)
        new = None if r.new_value is None else json.dumps(json.loads(r.new_value), sort_keys=True)
        got.add((r.resource_id, r.field, old, new, r.change))
    assert got == want


def test_snapshot_diff_with_itself_is_empty(spark, data_root):
    from gleaner.operators.reconcile import diff_records
    df = rs.snapshot(spark, f"{data_root}/odd", rs.CURRENT_SNAPSHOT)
    cols = [c for c in df.columns if c not in rs.KEYS]
    assert diff_records(df, df, "resource_id", cols).count() == 0
