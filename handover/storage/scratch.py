"""Scratch storage for intermediate results, shared by all executors."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from tempfile import TemporaryDirectory

from pyspark.sql import DataFrame, SparkSession

from handover.storage.folder import Folder, generate_unique_name

CHECKPOINT_DIR_CONFIG = "spark.checkpoint.dir"

_scoped_scratch_dir: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def new_scratch_uri(spark: SparkSession, prefix: str) -> str:
    """Return a unique URI under the cluster's shared checkpoint directory."""
    return f"{_scoped_scratch_dir.get() or _get_application_dir(spark)}/{prefix}-{generate_unique_name()}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch data that the current thread wrote inside the block.

    DataFrames created inside the block can't be used afterwards.
    """
    folder = Folder(spark, _get_application_dir(spark))
    with folder.staging() as scope_dir:
        token = _scoped_scratch_dir.set(folder.uri(scope_dir))
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to the scratch directory as Parquet and read it back.

    Use this when a result feeds several branches or iterations. The input is scanned once, the
    result survives executor loss, and Spark plans later joins using its actual size.
    """
    return _write_and_read(df, new_scratch_uri(df.sparkSession, "step"))


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step job and delete its intermediate tables."""
    uri = new_scratch_uri(spark, "result")
    with scratch_scope(spark):
        return _write_and_read(compute(), uri)


def checkpoint(df: DataFrame) -> DataFrame:
    """Return an eager, reliable checkpoint of a DataFrame, stored in the shared directory.

    With `spark.cleaner.referenceTracking.cleanCheckpoints` enabled, Spark deletes the files once
    they are no longer referenced.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(_get_checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def _write_and_read(df: DataFrame, uri: str) -> DataFrame:
    df.write.parquet(uri)
    return df.sparkSession.read.schema(df.schema).parquet(uri)


def _get_application_dir(spark: SparkSession) -> str:
    return f"{_get_checkpoint_dir(spark)}/handover-{spark.sparkContext.applicationId}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONFIG} to a folder that all executors share"
        )
    return f"file://{_get_local_temp_dir().name}"


@cache
def _get_local_temp_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="handover-", ignore_cleanup_errors=True)
