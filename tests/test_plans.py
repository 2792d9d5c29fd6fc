"""Physical-plan checks: join strategies, pushed filters and where Python runs."""

import pytest

from gleaner.plans import (fetches, indicators,
                           registrations, resources)

PYTHON_NODES = ("MapInArrow", "PythonMapInArrow", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_keys_are_reduced_before_the_shuffle(spark):
    from gleaner.operators.charts import group_avg
    from gleaner.operators.profile import describe_categorical
    from gleaner.sources.versioned import latest_per_key
    # Made-up rows where one key holds a third of the table.
    rows = [("hot" if i % 3 == 0 else f"k{i}", i, float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, n bigint, v double")
    latest = latest_per_key(df, ["k"], ["n"])
    assert {r.k: r.n for r in latest.collect()}["hot"] == 297
    for frame in (latest, group_avg(df, "k", "v"), describe_categorical(df, ["k"]), df.dropDuplicates(["k"])):
        assert "partial_" in plan_text(frame)
