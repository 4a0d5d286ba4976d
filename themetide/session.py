"""SparkSession setup and concurrent execution of independent jobs within a session."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def start_session(
    app_name: str = "themetide", master: str | None = None, **options: str
) -> SparkSession:
    """Get or create a SparkSession for the CLI and tests. The library itself works with any session."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(map=options)
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]], max_workers: int = 12
) -> list[Result]:
    """Run independent jobs in a thread pool and return their results in submission order.

    Gradient boosting runs many short sequential stages, so a single fit leaves most cores idle most of the time.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
