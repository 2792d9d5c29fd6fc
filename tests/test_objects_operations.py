import pytest

from gleaner.plans import objects as obj
from gleaner.plans import operations as ops
from tests.oracle import assert_same

CASES = [
    (obj.object_sync_plan, obj.SYNC_PLAN_SQL),
    (obj.largest_objects_top_k, obj.LARGEST_SOURCE_OBJECTS_SQL),
    (obj.destination_cleanup_report, obj.CLEANUP_BY_FOLDER_SQL),
    (ops.operation_elapsed_time, ops.ELAPSED_SECONDS_SQL),
    (ops.operation_status_classify, ops.WAITER_STATUS_SQL),
    (ops.operations_sort, ops.OPERATIONS_ORDER_SQL),
    (ops.operation_duration_by_type, ops.DURATION_PERCENTILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


def test_duration_labels(spark):
    from pyspark.sql import functions as F
    from gleaner.functions.times import duration_label
    df = spark.createDataFrame([(0,), (1,), (60,), (90,), (7200,), (259200,), (-30,), (None,)], "s bigint")
    got = [r[0] for r in df.select(duration_label(F.col("s"))).collect()]
    assert got == ["0 seconds", "1 second", "1 minute", "1 minute", "2 hours", "3 days", "-30 seconds", None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_repeated_plans_converge_to_the_source(spark, data_root, folder):
    from gleaner.operators.reconcile import sync_plan
    from gleaner.sources.tables import read_table
    data_dir = f"{data_root}/{folder}"
    rows = read_table(spark, data_dir, "object_listings").collect()
    src = {r.path: (r.size, r.md5, r.mtime, r.mode) for r in rows if r.listing == "source"}
    state = {r.path: (r.size, r.md5, r.mtime, r.mode) for r in rows if r.listing == "destination"}
    schema = "path string, size bigint, md5 string, mtime timestamp, mode int"
    src_df = spark.createDataFrame([(p, *v) for p, v in src.items()], schema)
    # Each pass applies only the first action per path, as the plan states.
    for _ in range(3):
        dst_df = spark.createDataFrame([(p, *v) for p, v in state.items()], schema)
        actions = sync_plan(src_df, dst_df).collect()
        if not actions:
            break
        for a in actions:
            if a.action == "copy":
                assert a.bytes_to_copy == src[a.path][0]
                state[a.path] = src[a.path]
            elif a.action == "remove":
                del state[a.path]
            elif a.action == "mtime_src_to_dst":
                state[a.path] = (*state[a.path][:2], src[a.path][2], state[a.path][3])
            elif a.action == "posix_src_to_dst":
                state[a.path] = (*state[a.path][:3], src[a.path][3])
    else:
        raise AssertionError("plans did not converge")
    assert set(state) == set(src)
    for p, (size, md5, mtime, mode) in src.items():
        got = state[p]
        # Equal size with a digest unknown on either side counts as the same content.
        assert got[0] == size and got[2] == mtime and got[3] == mode
        assert got[1] == md5 or got[1] is None or md5 is None
