"""Cluster utilities for the corpus operators: shipping code to executors and cleaning up shuffle files eagerly."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession

from footfall.session import session_defaults
from footfall.storage import (
    ScratchTable,
    materialise,
    materialise_bucketed,
    create_scratch_folder,
)

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Keep batches small: a task's working memory is tens of times its batch size.
BATCH_BYTES = 2 << 20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers, and cap the Arrow batch size unless the session already sets it.

    The code is distributed through the shared scratch folder, so executors added later also receive it.
    If the library was itself loaded from an archive, `spark-submit` has already distributed it.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    if spark.sparkContext in _prepared_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                zipfile.ZipInfo(str(module.relative_to(_PACKAGE_DIR.parent))),
                module.read_bytes(),
            )
    zip_path = create_scratch_folder(spark, "code") / f"{_PACKAGE_DIR.name}-workers.zip"
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri)
    _prepared_contexts.add(spark.sparkContext)


def stored(rows: DataFrame, label: str, **metrics: Column) -> ScratchTable:
    """Materialise `rows` to shared storage, and delete the upstream shuffle files as soon as the write finishes."""
    with session_defaults(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialise(rows, label, **metrics)


def store_bucketed(
    rows: DataFrame, label: str, key: str, **metrics: Column
) -> ScratchTable:
    """Like `stored`, but bucket the table by `key` so that later joins and aggregations on it avoid a shuffle."""
    with session_defaults(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialise_bucketed(rows, label, key, **metrics)
