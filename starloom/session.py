"""Spark session configuration that the jobs rely on, and the shared folder for their intermediate data."""

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starloom.sources.files import ScratchFolder

log = logging.getLogger(__name__)

_scratch: ContextVar[ScratchFolder | None] = ContextVar("scratch", default=None)

# Above this many shuffle partitions Spark reports only their average size, unless configured to track
# outliers. Without that, adaptive query execution (AQE) cannot detect a skewed partition.
_MAX_ACCURATE_STATS_PARTITIONS = 2000
_ACCURATE_BLOCK_SKEW_CONF = "spark.shuffle.accurateBlockSkewedFactor"

# These take effect only if they are set before the session starts.
STARTUP_SETTINGS = {
    _ACCURATE_BLOCK_SKEW_CONF: "2",
    # A load runs dozens of queries, which overflow the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Parquet write options for datasets that grow with order volume.
ZSTD_WRITE_OPTIONS = {"compression": "zstd"}

SQL_DEFAULTS = {
    # One customer, craftsman or product may account for a third of all orders. Split such skewed
    # join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Use a shuffled hash join when a dimension's partitions are small at runtime, saving a sort of the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Listing ten years of monthly partitions is faster on the driver than in a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Streaming state grows with the number of customers, so it is kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_or_create_session(app_name: str) -> SparkSession:
    """Return the active session, or create one with ``STARTUP_SETTINGS``."""
    active_session = SparkSession.getActiveSession()
    return (
        active_session
        or SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; a negative value means it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def planned_size(stored: DataFrame) -> int:
    """Return the optimizer's size estimate for a table in bytes, based on its file sizes."""
    return stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(*stored: DataFrame) -> bool:
    """Return True if every table's file-based size estimate is within the broadcast threshold."""
    return max(map(planned_size, stored)) <= get_broadcast_threshold(
        stored[0].sparkSession
    )


def configure(
    spark: SparkSession, defaults: dict[str, str] = SQL_DEFAULTS
) -> SparkSession:
    """Apply the defaults without overriding values already set on the session."""
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    if (
        get_shuffle_partitions(spark) > _MAX_ACCURATE_STATS_PARTITIONS
        and spark.conf.get(_ACCURATE_BLOCK_SKEW_CONF, None) is None
    ):
        log.warning(
            "Start the session with %s=2, or joins on hot keys may not be split.",
            _ACCURATE_BLOCK_SKEW_CONF,
        )
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="starloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/starloom-{purpose}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the rows to the shared folder, so that they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def measured(rows: DataFrame, **options: str) -> DataFrame:
    """Materialize the rows as Parquet in the shared folder, so that joins are planned with their actual size.

    AQE would also detect a small join side, but only after shuffling the large one.
    """
    scratch_folder = _scratch.get()
    path = (
        scratch_folder / uuid.uuid4().hex
        if scratch_folder
        else make_unique_path(rows.sparkSession, "rows")
    )
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize the rows with ``measured`` and return them with the named aggregates, observed in the same pass."""
    observation = Observation()
    materialized = measured(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized, observation.get


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all data that ``measured`` materialized within the block."""
    scratch_folder = ScratchFolder(spark, get_shared_folder(spark))
    token = _scratch.set(scratch_folder)
    try:
        yield
    finally:
        _scratch.reset(token)
        scratch_folder.remove()
