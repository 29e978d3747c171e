"""Intermediate tables stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from tonearm.session import releasing_shuffles
from tonearm.sources.files import Folder

_SCOPE_PROPERTY = "tonearm.scratch"
_application_folders: dict[tuple[str, str], str] = {}
_scratch_tables: WeakSet[DataFrame] = WeakSet()
_lock = threading.Lock()


def _get_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tonearm-"))
    return sc.getCheckpointDir()


def _get_current_scope(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = _get_checkpoint_folder(spark)
        key = (sc.applicationId, checkpoint_dir)
        if key not in _application_folders:
            app_folder = Folder(spark, checkpoint_dir).new_child("tonearm-")
            app_folder.remove_at_exit()
            _application_folders[key] = app_folder.path
    return Folder(
        spark, sc.getLocalProperty(_SCOPE_PROPERTY) or _application_folders[key]
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that is cleaned up when the application or enclosing `scratch_scope` exits."""
    return _get_current_scope(spark).new_child(f"{prefix}-").path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit, so that they do not accumulate in streaming jobs."""
    sc = spark.sparkContext
    parent_path = sc.getLocalProperty(_SCOPE_PROPERTY)
    scope = _get_current_scope(spark).new_child("scope-")
    sc.setLocalProperty(_SCOPE_PROPERTY, scope.path)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, parent_path)
        scope.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, for reuse by multiple downstream steps.

    This truncates the lineage like a checkpoint, and also enables column pruning and accurate size statistics for
    join planning. A DataFrame returned by this function is not written again.
    """
    return (
        rows
        if rows in _scratch_tables
        else _write_scratch_table(rows, _get_current_scope(rows.sparkSession))
    )


def materialize_results(
    spark: SparkSession, step: Callable[[], Iterable[DataFrame]]
) -> list[DataFrame]:
    """Materialize the DataFrames returned by `step` and delete its intermediate scratch tables."""
    parent_scope = _get_current_scope(spark)
    with scratch_scope(spark):
        return [_write_scratch_table(df, parent_scope) for df in step()]


def _write_scratch_table(rows: DataFrame, scope: Folder) -> DataFrame:
    path = scope.new_child("table-").path
    with releasing_shuffles(rows.sparkSession):
        rows.write.parquet(path)
    _scratch_tables.add(
        materialized := rows.sparkSession.read.schema(rows.schema).parquet(path)
    )
    return materialized
