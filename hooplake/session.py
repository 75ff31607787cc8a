"""Spark session setup for the CLI, and concurrent job execution within one session."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Let a task keep writers open for up to this many table partitions. Otherwise it sorts all its rows by partition.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
# None of these settings affect job results.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, a shuffle with many partitions reports average block sizes, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Daily runs reuse the same plans, which exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Scheduled jobs run unattended and need no open web UI port.
    "spark.ui.enabled": "false",
    **CONCURRENT_WRITER_SETTINGS,
}
# Spark's own limit for reporting the exact size of each shuffle partition.
MAX_PARTITIONS_WITH_EXACT_STATS = 2000


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with ``settings`` overriding the defaults. Master, storage and sizing come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the same catalogs and ``settings`` as overrides, leaving ``spark`` unchanged."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    return session


def with_lenient_casts(spark: SparkSession) -> SparkSession:
    """Return a new session with the same catalogs and settings but ANSI mode off, so invalid casts return null."""
    return with_settings(spark, {"spark.sql.ansi.enabled": "false"})


def uses_concurrent_writers(spark: SparkSession) -> bool:
    """Return whether the session allows at least as many writers per task as :data:`CONCURRENT_WRITER_SETTINGS`."""
    return all(
        int(spark.conf.get(key)) >= int(value)
        for key, value in CONCURRENT_WRITER_SETTINGS.items()
    )


def can_split_skewed_joins(spark: SparkSession) -> bool:
    """Return whether adaptive query execution (AQE) can detect and split skewed join partitions."""
    get_conf = spark.conf.get
    aqe_flags = [
        get_conf("spark.sql.adaptive.enabled"),
        get_conf("spark.sql.adaptive.skewJoin.enabled"),
    ]
    initial_count = get_conf(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    has_exact_stats = (
        int(initial_count or get_conf("spark.sql.shuffle.partitions"))
        <= MAX_PARTITIONS_WITH_EXACT_STATS
    )
    reports_skew = float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    return all(flag.lower() == "true" for flag in aqe_flags) and (
        has_exact_stats or reports_skew
    )


def run_concurrently[T](
    spark: SparkSession, steps: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    This lets jobs on small tables use the cores that a large one leaves idle. All steps
    finish before the first failure is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
