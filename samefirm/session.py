"""SparkSession setup with the recommended configuration for the jobs."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_settings_lock = Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, with `settings` overriding the recommended defaults."""
    options = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("samefirm").config(map=options).getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Set a config key if it is unset, and unset it when the last context using it exits."""
    key = spark, setting
    with _settings_lock:
        if (
            is_managed := _setting_ref_counts[key] > 0
            or spark.conf.get(setting, None) is None
        ):
            _setting_ref_counts[key] += 1
            spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _settings_lock:
            _setting_ref_counts[key] -= is_managed
            if is_managed and not _setting_ref_counts[key]:
                spark.conf.unset(setting)
