"""Spark session helpers."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import Any
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# ANSI mode (Spark's default) raises an error on overflow. The other settings do not affect results.
DEFAULT_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Decimal rows are much more expensive to process than their size suggests, so keep small stages parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.files.openCostInBytes": "256k",
    # A single period close generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_MAX_CONCURRENT_ACTIONS = 8

# Spark sizes tasks by compressed bytes, but decimal rows are about 20x larger in a sort or a hash table.
_PARTITION_BYTE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
    # Per-file overhead. Spark's 4 MB default would limit a 16 MB partition to four files, however small they are.
    "spark.sql.files.openCostInBytes": 128 * 2**10,
}

# Input bytes per initial shuffle partition. AQE coalesces small partitions but rarely splits large ones.
_INPUT_BYTES_PER_PARTITION = 8 * 2**20

_PARENT_SESSIONS: WeakKeyDictionary[SparkSession, SparkSession] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI or tests. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("saldo").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_tuned_session(spark: SparkSession, input_bytes: int = 0) -> SparkSession:
    """Return a session with the current settings of ``spark``, tuned to keep partitions small as tables grow.

    A lazily evaluated DataFrame runs under the session that read it, so the tuning is applied to a child session
    and ``spark`` is left unchanged. Returns ``spark`` itself if no tuning is needed.
    """
    base_settings = spark.conf.getAll
    to_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    settings = base_settings | {
        name: str(min(to_bytes(spark.conf.get(name)), limit))
        for name, limit in _PARTITION_BYTE_LIMITS.items()
    }
    partitions = max(
        get_shuffle_partitions(spark), input_bytes // _INPUT_BYTES_PER_PARTITION
    )
    settings["spark.sql.shuffle.partitions"] = str(partitions)
    if settings == base_settings:
        return spark
    child_session = _get_or_create_child_session(spark, partitions)
    child_settings = child_session.conf.getAll
    for name in child_settings.keys() - settings.keys():
        child_session.conf.unset(name)
    for name, value in settings.items() - child_settings.items():
        # Spark rejects changes to application-level settings, which already apply to every session.
        with suppress(AnalysisException):
            child_session.conf.set(name, value)
    return child_session


@functools.lru_cache(maxsize=16)
def _get_or_create_child_session(spark: SparkSession, partitions: int) -> SparkSession:
    """Return a child session per shuffle partition count, cached because a new one recompiles all generated code."""
    child_session = spark.newSession()
    _PARENT_SESSIONS[child_session] = get_parent_session(spark)
    return child_session


def get_parent_session(spark: SparkSession) -> SparkSession:
    """Return the original session that a child session derives from, or ``spark`` itself if it is not a child."""
    return _PARENT_SESSIONS.get(spark, spark)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def trim_native_memory(spark: SparkSession) -> None:
    """Ask the driver JVM to release freed native memory to the operating system.

    The C allocator retains memory freed by the JIT compilers and Spark's many threads, which counts heavily against
    a container's memory limit over a long series of jobs. This is a no-op if the JVM does not support the command.
    """
    mbean_server = getattr(
        spark._jvm, "java.lang.management.ManagementFactory"
    ).getPlatformMBeanServer()
    # The concrete class of ``mbean_server`` is inaccessible from Py4J, so call it through its public interface.
    methods = (
        getattr(spark._jvm, "java.lang.Class")
        .forName("javax.management.MBeanServer")
        .getMethods()
    )
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    arguments = spark.sparkContext._gateway.new_array(
        getattr(spark._jvm, "java.lang.Object"), 4
    )
    arguments[0] = getattr(spark._jvm, "javax.management.ObjectName")(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    with suppress(Py4JJavaError):
        invoke_method.invoke(mbean_server, arguments)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small tables do not leave the cluster idle.

    Returns the results in input order. If an action fails, its exception is raised after the others finish.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
