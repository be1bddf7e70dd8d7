"""Helpers for configuring Spark sessions and running independent Spark actions concurrently."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# These settings do not affect results, so the library also works with an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Disable isolation so that streaming micro-batches reuse generated code instead of recompiling it.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Number of active temporary_defaults contexts per (session ID, setting name).
_ref_counts: Counter[tuple[str, str]] = Counter()
_ref_counts_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("brewline").config(
        map=RECOMMENDED_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, skipping any that are already set explicitly on the session.

    Contexts may overlap across threads: a setting is unset only when the last context using it exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _ref_counts_lock:
        managed_keys = [
            key
            for key in settings
            if _ref_counts[session_id, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not _ref_counts[session_id, key]:
                spark.conf.set(key, settings[key])
            _ref_counts[session_id, key] += 1
    try:
        yield
    finally:
        with _ref_counts_lock:
            for key in managed_keys:
                _ref_counts[session_id, key] -= 1
                if not _ref_counts[session_id, key]:
                    del _ref_counts[session_id, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent tasks concurrently and return their results keyed by name.

    Every task runs to completion even if another fails. Failures are then raised as one ``ExceptionGroup``.
    """
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(task))
            for name, task in tasks.items()
        }
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if failures:
        raise ExceptionGroup(f"failed: {', '.join(failures)}", list(failures.values()))
    return {name: future.result() for name, future in futures.items()}
