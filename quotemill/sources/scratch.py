"""Checkpoint and cache intermediate results in ways that tolerate executor loss."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.files import Folder, unique_name

log = logging.getLogger(__name__)

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which checkpoints are made to go to.

    Only a session on a single machine may leave the setting out, and gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (
            current_dir and current_dir.startswith(Folder(spark, configured_dir).path)
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if not current_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quotemill-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    folder = output_dir or f"{ensure_checkpoint_dir(spark)}/output-{unique_name()}"
    log.info("storing output in %s", folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory and truncate the lineage."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so Spark has accurate sizes for join planning."""
    path = f"{ensure_checkpoint_dir(rows.sparkSession)}/table-{unique_name()}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions inside the block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
