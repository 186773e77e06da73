"""Spark session settings tuned for this library. All jobs also accept a user-provided session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep one distinct-count sketch per feature and month in memory instead of sorting the input.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Reuse compiled code, since a run has hundreds of stages and many are similar.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing Python call sites costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

HASH_JOIN_SETTING = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
# A hash table takes several times its compressed shuffle size, and a task may build several.
_HEAP_BYTES_PER_SHUFFLE_BYTE = 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the spark-submit setting."""
    builder = SparkSession.builder.appName("subtide").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def hash_joins(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffled hash joins to avoid sorting both sides of a join.

    AQE chooses a hash join only if runtime statistics show that every partition of one side fits
    in task memory. Other joins still use sort-merge and can spill. A threshold already configured
    on the session is left unchanged.
    """
    if spark.conf.get(HASH_JOIN_SETTING, None) is not None:
        yield
        return
    spark.conf.set(
        HASH_JOIN_SETTING,
        _get_heap_bytes_per_task(spark) // _HEAP_BYTES_PER_SHUFFLE_BYTE,
    )
    try:
        yield
    finally:
        spark.conf.unset(HASH_JOIN_SETTING)


def _get_heap_bytes_per_task(spark: SparkSession) -> int:
    sc = spark.sparkContext
    if sc.master.partition("[")[0] == "local":
        return spark._jvm.Runtime.getRuntime().maxMemory() // sc.defaultParallelism
    # The executor list includes the driver.
    num_executors = max(1, len(sc._jsc.statusTracker().getExecutorInfos()) - 1)
    configured_cores = int(spark.conf.get("spark.executor.cores", "1"))
    cores_per_executor = max(configured_cores, sc.defaultParallelism // num_executors)
    return (sc._jsc.sc().executorMemory() << 20) // cores_per_executor
