"""Readers for the input tables, each a ``<name>.parquet`` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.measures import daily_measures
from quotemill.schemas import INPUT_TABLES
from quotemill.sources.files import Folder, escape_glob

# By default Spark silently skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "365000d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read price bars in the operators' schema: symbol, date, OHLCV and three daily measures."""
    bars_df = read_table(spark, data_dir, "price_bars")
    return bars_df.withColumnRenamed("trade_date", "date").withColumns(daily_measures())


def read_bars_and_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> list[DataFrame]:
    """Return the result of :func:`read_bars`, followed by the named input tables."""
    return [read_bars(spark, data_dir), *read_tables(spark, data_dir, *names)]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a file stream, oldest first, including late-arriving files.

    ``files_per_batch`` splits up a large backlog, so a restart reprocesses at most one batch.
    """
    # The file source treats a plain path as a folder. A glob can also match a single file, but
    # Spark would silently wait forever on a misspelled one, so check that the path exists.
    if not Folder(spark, data_dir).exists(f"{name}.parquet"):
        raise FileNotFoundError(f"{data_dir} has no {name}.parquet")
    return (
        spark.readStream.schema(INPUT_TABLES[name])
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE)
        .parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
    )
