"""Parquet and CSV outputs that are stored at a fixed path and overwritten in full."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit, when
from pyspark.sql.types import StringType, StructType

from quotemill.functions.dates import EXPORT_DATE_FORMAT
from quotemill.sources.files import Folder, unique_name

SUPERSEDED_DIR = "_superseded"

# Standard CSV: a header row, quotes escaped by doubling, and surrounding whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": EXPORT_DATE_FORMAT,
}


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    with _staged_overwrite(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_split_tables(
    rows: DataFrame, path: str, condition: Column, table_names: tuple[str, str]
) -> list[DataFrame]:
    """Overwrite two Parquet tables under ``path``: rows that match ``condition``, and the rest.

    Both are written in one pass and replaced together, so each row is in exactly one of them.
    Returns DataFrames that read the tables back.
    """
    spark = rows.sparkSession
    with _staged_overwrite(spark, path) as staging_path:
        split_index = when(condition, 0).otherwise(1)
        rows.withColumn("side", split_index).write.partitionBy("side").parquet(
            staging_path
        )
        folder = Folder(spark, staging_path)
        for index, name in enumerate(table_names):
            if folder.exists(f"side={index}"):
                folder.move(f"side={index}", name)
            else:
                rows.limit(0).write.parquet(f"{staging_path}/{name}")
    return [
        spark.read.schema(rows.schema).parquet(f"{path}/{name}") for name in table_names
    ]


def write_csv(rows: DataFrame, path: str) -> int:
    """Overwrite the CSV export at ``path`` and return the row count.

    Reading the part files in name order preserves the row order.
    """
    observation = Observation()
    observed_df = rows.observe(observation, count(lit(1)).alias("n_rows"))
    with _staged_overwrite(rows.sparkSession, path) as staging_path:
        observed_df.write.options(**_CSV_OPTIONS, emptyValue="").csv(staging_path)
    return observation.get["n_rows"]


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV export, failing on a header mismatch or a malformed record."""
    parsed_schema = StructType.fromDDL(schema)
    # Only string columns can contain line breaks, and multiLine makes files unsplittable.
    has_string_column = any(
        isinstance(field.dataType, StringType) for field in parsed_schema
    )
    return (
        spark.read.schema(parsed_schema)
        .options(
            **_CSV_OPTIONS,
            multiLine=has_string_column,
            enforceSchema=False,
            mode="FAILFAST",
        )
        .csv(path)
    )


@contextmanager
def _staged_overwrite(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` on success; old output moves to ``_superseded``.

    Spark's overwrite mode deletes first, so a failed write would leave readers with no data.
    """
    parent_path, name = posixpath.split(path.rstrip("/"))
    parent = Folder(spark, parent_path or ".")
    versioned_name = f"{name}-{unique_name()}"
    if (
        parent.exists(name)
        and not parent.exists(f"{name}/_SUCCESS")
        and not parent.is_empty(name)
    ):
        raise FileExistsError(f"{path} holds something other than an earlier output")
    yield f"{parent.path}/_{versioned_name}"
    if parent.exists(name):
        parent.move(name, f"{SUPERSEDED_DIR}/{versioned_name}")
    parent.move(f"_{versioned_name}", name)
