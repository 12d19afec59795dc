"""SparkSession setup and concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if this introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One load generates more classes than the default codegen cache can retain for the next load.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark regenerates the plan description after every stage, even if it is never displayed.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. The master, memory and partition counts are left to ``spark-submit``."""
    options = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("starmart").config(map=options).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    This lets jobs on small tables use cores that larger jobs leave idle. Steps inherit the caller's
    job group, so they are cancelled together. Exceptions are raised only after all steps finish.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        # Wrap each step separately so that it gets its own copy of the job properties.
        wrapped_steps = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, step) for step in wrapped_steps]
    return [future.result() for future in futures]
