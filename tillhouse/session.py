"""SparkSession builders for the CLI and tests. Every job also accepts a user-provided session."""

from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Allow adaptive query execution to resize the partitions of cached micro-batches too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Cached micro-batches are scanned too few times to justify the cost of compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Recording the Python call site of each column expression costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session on the master set by `spark-submit`, with `settings` overriding the defaults."""
    return (
        SparkSession.builder.appName("tillhouse")
        .config(map={**_DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def local_session(
    cores: int, settings: Mapping[str, str] | None = None, memory: str = "8g"
) -> SparkSession:
    """Return a local-mode session with one shuffle partition per core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": str(cores),
        # Local files are cheap to open, so even small ones are worth splitting across cores.
        "spark.sql.files.openCostInBytes": "256k",
    }
    return get_session({**local_settings, **(settings or {})})


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with `settings` overriding the config of `spark`. The original session is unaffected."""
    new_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - new_session.conf.getAll.items():
        # A builder can leave application-wide settings on a running session, and these cannot be set per session.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return new_session
