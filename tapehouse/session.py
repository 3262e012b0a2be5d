"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the call site of every expression slows down jobs that replan each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = RLock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default config, overridden by ``settings``."""
    config = {**DEFAULT_SPARK_CONFIG, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    with _settings_lock:
        previous = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
