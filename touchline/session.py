"""Spark session creation and temporary configuration overrides."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# The JVM doesn't JIT-compile methods above this size, so generated code for wide tables would run interpreted.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

DEFAULT_SETTINGS = {
    **CODEGEN_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming queries keep state without a watermark, so it must be stored on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For each (session, setting): the original value keyed by None, then each active override keyed by its token.
_active_overrides: dict[tuple[SparkSession, str], dict] = {}
_settings_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. These settings don't affect results."""
    builder = SparkSession.builder.appName("touchline").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override runtime settings inside a ``with`` block. Each is restored once its last active override ends.

    Blocks in different threads may exit in any order.
    """
    token = object()
    try:
        with _settings_lock:
            for name, value in settings.items():
                _active_overrides.setdefault(
                    (spark, name), {None: spark.conf.get(name, None)}
                )[token] = value
                spark.conf.set(name, value)
        yield
    finally:
        with _settings_lock:
            for name in settings:
                if token in _active_overrides.get((spark, name), ()):
                    _release_override(spark, name, token)


def _release_override(spark: SparkSession, name: str, token: object) -> None:
    del _active_overrides[spark, name][token]
    *_, (latest_token, value) = _active_overrides[spark, name].items()
    if latest_token is None:
        del _active_overrides[spark, name]
    if value is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, value)


def write_parquet(
    rows: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    **options: object
) -> None:
    """Write a Parquet table with ``CODEGEN_SETTINGS`` and a ``_SUCCESS`` marker, regardless of the session config."""
    with session_settings(rows.sparkSession, CODEGEN_SETTINGS):
        writer = rows.write.mode(mode).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.options(**options).parquet(path, partitionBy=list(partition_by) or None)
