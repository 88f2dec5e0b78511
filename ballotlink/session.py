"""Helpers for creating a SparkSession and running independent Spark actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let adaptive query execution (AQE) split skewed join keys, even if it adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark would otherwise average block sizes and miss the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A delivery runs dozens of query plans that share most of their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a per-session class loader, the codegen compiler looks up classes remotely.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE rebuilds the plan description after every stage, and key expressions make plans long.
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "ballotlink",
    master: str | None = None,
    extra_conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings; the cluster config controls sizing."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, or the default parallelism if unset."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


def get_num_partitions(spark: SparkSession, n_rows: int, rows_per_task: int) -> int:
    """Return :func:`get_shuffle_partitions`, or more if needed to stay within ``rows_per_task``."""
    return max(get_shuffle_partitions(spark), -(-n_rows // rows_per_task))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that small jobs can use idle cores.

    Returns the results in input order. All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
