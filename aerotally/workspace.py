"""Checkpointing, caching and scratch storage for intermediate results that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="aerotally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_name(prefix: str) -> str:
    """Generate a directory, view or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for the outputs of one run."""
    return f"{shared_folder(spark)}/{unique_name(prefix)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_columnar(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet. Use for large results scanned many times."""
    path = scratch_folder(rows.sparkSession, "intermediate")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the ``with`` block. Lost partitions are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
