"""Spark session setup and concurrent execution of independent steps."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from fraudmart.storage import files
from fraudmart.storage.scratch import new_scratch_folder

# Performance tuning only: job results do not depend on the session's settings or time zone.
_STARTUP_SETTINGS = {
    # A load reuses the same few hundred generated classes for every day.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With artifact isolation, codegen makes a remote lookup for every candidate class name.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Applied unless already set by the cluster or the caller.
_DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # By default Spark starts one task for every landed folder or file that it lists.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
}

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("fraudmart")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name in _DEFAULT_SETTINGS.keys() - spark.conf.getAll.keys():
        spark.conf.set(name, _DEFAULT_SETTINGS[name])
    return spark


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors, once per application, so they don't need it installed."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        if context.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        uri = files.qualify_uri(spark, new_scratch_folder(spark, "package")) + ".zip"
        files.create(uri, buffer.getvalue())
        context.addPyFile(quote(uri, safe=":/@"))
        _shipped_app_ids.add(context.applicationId)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    All steps finish before the first error is raised, so none is still writing when it propagates.
    The steps inherit the caller's job group and tags, so cancelling the caller cancels them.
    """
    with ThreadPoolExecutor(max_workers=len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
