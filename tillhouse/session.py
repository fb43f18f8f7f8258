"""Spark session configuration, with helpers for size estimation and concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Performance tuning only; these settings do not affect results.
DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SPARK_CONF``. The library works with any session."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone a session on the same cluster with config overrides that do not affect other jobs."""
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, **overrides}.items():
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    return session


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps as concurrent Spark jobs, wait for all, and raise the first error."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark would broadcast ``df``. Skew and layout do not matter at that size."""
    return estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")`` without triggering a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
