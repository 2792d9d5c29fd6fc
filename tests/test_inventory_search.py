import json
import random
import re

from hypothesis import given
from hypothesis import strategies as st

from gleaner.operators.edits import fewest_edits
from gleaner.plans.resources import CURRENT_SNAPSHOT, KEYS, PREVIOUS_SNAPSHOT, resource_element_edits


def fewest(old, new):
    row = list(range(len(new) + 1))
    for i, a in enumerate(old):
        above, row = row, [i + 1]
        for j, b in enumerate(new):
            row.append(above[j] if a == b else 1 + min(above[j + 1], row[j]))
    return row[-1]


def check_edits(old, new, edits):
    removed = {p for change, p, _ in edits if change == "-"}
    added = {p for change, p, _ in edits if change == "+"}
    assert all(v == (old if change == "-" else new)[p] for change, p, v in edits)
    assert [v for i, v in enumerate(old) if i not in removed] == [v for i, v in enumerate(new) if i not in added]
    assert len(edits) == len(removed) + len(added) == fewest(old, new)


@given(st.lists(st.sampled_from("abc"), max_size=12), st.lists(st.sampled_from("abcd"), max_size=12))
def test_edits_are_few_and_right(old, new):
    check_edits(old, new, fewest_edits(old, new))


def test_resource_edits(spark, data_root):
    for folder in ("odd", "sf0.01"):
        rows = spark.read.parquet(f"{data_root}/{folder}/resources.parquet").collect()
        sides = {day: {r.resource_id: r for r in rows if str(r.snapshot_date) == day} for day in (PREVIOUS_SNAPSHOT, CURRENT_SNAPSHOT)}

        def elements(row, field):
            if field == "description":
                return [] if row.description is None else [json.dumps(line, ensure_ascii=False) for line in row.description.split("\n")]
            return [e.asDict() if hasattr(e, "asDict") else json.dumps(e, ensure_ascii=False) for e in row[field] or []]

        got = {(r.resource_id, r.field): r for r in resource_element_edits(spark, f"{data_root}/{folder}").collect()}
        changed = set()
        for key in sides[PREVIOUS_SNAPSHOT].keys() & sides[CURRENT_SNAPSHOT].keys():
            for field in ("zones", "quotas", "labels", "members", "description"):
                old, new = (elements(side[key], field) for side in sides.values())
                if old != new:
                    changed.add((key, field))
                    read = json.loads if field in ("quotas", "labels") else str
                    edits = [(e.change, e.position, read(e.value)) for e in got[key, field].edits]
                    check_edits(old, new, edits)
                    assert (got[key, field].n_removed, got[key, field].n_added) == tuple(sum(e[0] == sign for e in edits) for sign in "-+")
        assert changed == got.keys()
