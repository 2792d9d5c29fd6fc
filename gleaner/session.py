"""Session settings and shared working folders."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Settings the jobs are designed for: UTC session time, adaptive execution for
# runtime re-planning and skew splitting, Arrow transfer, no web UI, and
# removal of checkpoint files once the data they hold is no longer referenced.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "gleaner",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and working tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Jobs
    that write intermediate tables put them under this folder so that every
    executor can reach them; a machine-local folder would break on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        # A single-machine session has no cluster to share with, so a fresh
        # local folder is as good as any; clusters must name a shared one.
        # (The setting itself cannot change at run time; the context's folder can.)
        root = tempfile.mkdtemp(prefix="gleaner-checkpoints-")
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs "
            "that write working tables")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/gleaner/{label}-{uuid.uuid4().hex[:12]}"


def run_concurrently(*actions: Callable[[], object]) -> list:
    """Run independent Spark actions from parallel driver threads.

    Each action is its own Spark job; submitting them together lets small
    jobs share the cluster instead of queueing one after another. Results are
    returned in order; the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]


def broadcast_if_small(df, max_rows: int = 1_000_000):
    """``df`` marked for broadcast when it has at most ``max_rows`` rows (one
    bounded counting job decides), else ``df`` unchanged so the join shuffles.

    Use for join sides whose size is data-dependent but usually small, where
    waiting for adaptive execution would let the large side shuffle first.
    """
    from pyspark.sql import functions as F
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
