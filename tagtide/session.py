"""SparkSession setup for CLI jobs and default configuration for streaming queries."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_JOB_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing Python call sites costs several JVM calls per expression in every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

STREAM_SETTINGS = {
    # The default state store keeps all streaming state on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Allow AQE to coalesce a small cached batch into a few partitions.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(
    app_name: str = "tagtide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library behaves the same with a caller-provided session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_JOB_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already configured on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
