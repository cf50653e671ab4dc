"""Spark session setup for the command-line jobs, and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.master": "local[*]",
    "spark.ui.enabled": "false",
    # At the default log level, Spark's output makes the batch previews hard to find.
    "spark.log.level": "WARN",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# The application name PySpark uses when the launcher does not set one.
_DEFAULT_APP_NAME = "pyspark-shell"


def build_session(app_name: str) -> SparkSession:
    """Return the active session unchanged, or create one with defaults for settings the launcher left unset."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    # SparkConf sees the settings given to spark-submit only once the JVM is attached.
    SparkContext._ensure_initialized()
    return SparkSession.builder.config(
        conf=apply_defaults(SparkConf(), app_name)
    ).getOrCreate()


def apply_defaults(conf: SparkConf, app_name: str) -> SparkConf:
    if conf.get("spark.app.name", _DEFAULT_APP_NAME) == _DEFAULT_APP_NAME:
        conf.setAppName(app_name)
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    return conf


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark SQL settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
