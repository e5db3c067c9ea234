"""Reading the curation tables from a folder of Parquet files.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``:
``image_files`` (drop-folder listing with bytes), ``stage_manifests``,
``dataset_rows`` (versioned history), ``processed_files``, ``dag_runs``,
``label_vocab``, ``image_embeddings`` and ``caption_outputs``.
"""

from __future__ import annotations

import os
import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from pixlake.executors import ship_package

TABLE_NAMES = (
    "image_files",
    "stage_manifests",
    "dataset_rows",
    "processed_files",
    "dag_runs",
    "label_vocab",
    "image_embeddings",
    "caption_outputs",
)


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily scan one table; filters and projections applied later reach the Parquet reader.

    Jobs start here, so this is also where the package is made importable by
    the session's Python workers (once per SparkContext).
    """
    ship_package(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a job's intermediate or published output.

    It lives under the cluster's shared ``spark.checkpoint.dir`` so that every
    executor can read and write it and a lost executor loses nothing. Only a
    local-mode session without that setting falls back to a new temporary
    folder, which is then also registered as its checkpoint folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="pixlake-")
        spark.sparkContext.setCheckpointDir(os.path.join(base, "checkpoints"))
    return posixpath.join(base.rstrip("/"), "pixlake", f"{purpose}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, reusing the configured shared folder."""
    if spark.sparkContext.getCheckpointDir():
        return
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        spark.sparkContext.setCheckpointDir(base)
        return
    shared_work_dir(spark, "checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        raise RuntimeError("no checkpoint folder available")
