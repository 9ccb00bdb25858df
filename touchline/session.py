"""Spark session creation, temporary config overrides and concurrent job submission."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The jobs build many wide plans, so enlarge the codegen cache and skip per-column call site capture.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.Lock()
# For each session and config key: the original value, followed by each active override.
_conf_overrides: dict[tuple[int, str], dict[object, str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults and ``settings``; other config comes from the cluster."""
    builder = SparkSession.builder.appName("touchline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_CONF, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session and restore the previous values on exit.

    Contexts may be nested or overlap across threads: the most recent active override takes precedence.
    """
    token = object()
    with _settings_lock:
        for key, value in settings.items():
            previous_value = spark.conf.get(key, None)
            spark.conf.set(key, str(value))
            _conf_overrides.setdefault((id(spark), key), {None: previous_value})[
                token
            ] = str(value)
    try:
        yield
    finally:
        with _settings_lock:
            for key in settings:
                _remove_conf_override(spark, key, token)


def _remove_conf_override(spark: SparkSession, key: str, token: object) -> None:
    overrides = _conf_overrides[id(spark), key]
    del overrides[token]
    *earlier_values, value = overrides.values()
    if not earlier_values:
        del _conf_overrides[id(spark), key]
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Results are returned in argument order. All actions finish before the first failure is raised.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
