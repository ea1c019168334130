"""Spark session setup, shared scratch storage and concurrent action execution."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from pathlib import Path
from typing import TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ledgerfold.sources.folders import Folder

T = TypeVar("T")

#: Performance tuning only: none of these settings affect results.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when all partitions are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The ledger query overflows the default codegen cache and has a long explain output.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}

#: Target rows per shuffle partition, about 100 MB in a hash table.
ROWS_PER_TASK = 400_000

#: AQE coalesces partitions by compressed size, but their in-memory size is many times larger.
_SMALL_TASK_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
}


def session_builder(app_name: str = "ledgerfold") -> SparkSession.Builder:
    """Return a builder with the recommended config. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_CONF)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs on one machine may go without the setting; it uses its SQL warehouse.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None or urlparse(configured_dir).path not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a scratch path as Parquet and read it back.

    Prefer this to :func:`checkpoint` for large DataFrames that are counted or joined: Spark gets
    accurate size statistics, metadata-only counts and column pruning.
    """
    return _written(df, new_scratch_path(df.sparkSession, prefix))


@contextmanager
def temporary_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a variant of :func:`materialise_as_parquet` whose files are deleted on exit."""
    path = new_scratch_path(spark, "temporary")
    temp_dir = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = temp_dir.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(temp_dir)
    try:
        yield lambda df, prefix: _written(df, f"{path}/{prefix}-{uuid.uuid4().hex}")
    finally:
        fs.delete(temp_dir, True)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings and restore them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def scale_shuffle_partitions(
    spark: SparkSession, row_count: int
) -> AbstractContextManager:
    """Temporarily scale shuffle partitions to ``row_count`` so they stay small for hash joins."""
    if row_count <= ROWS_PER_TASK:
        return nullcontext()
    conf_key = "spark.sql.shuffle.partitions"
    num_partitions = max(int(spark.conf.get(conf_key)), row_count // ROWS_PER_TASK + 1)
    return session_settings(spark, {conf_key: str(num_partitions), **_SMALL_TASK_CONF})


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so that executors can import it without installing it."""
    package_dir = Path(__file__).parent
    zip_name = f"{package_dir.name}-modules.zip"
    already_shipped = any(
        file.endswith(zip_name) for file in spark.sparkContext.listFiles
    )
    if already_shipped or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "modules"))
    folder.add_file(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{zip_name}")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
