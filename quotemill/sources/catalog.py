"""Register the star schema tables in the Spark catalog.

Catalog entries are updated one at a time, so repointing three tables could expose new dimensions
alongside old facts. Each table is therefore a fixed view over a fourth view, the only one that
references the files. Spark's optimiser reduces each table's view to a plain scan of its own files.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from quotemill.schemas import STAR_TABLES

_CURRENT_LOAD = "current_load"
_COLUMN_TYPES = {
    table: dict(column.split() for column in schema.split(", "))
    for table, schema in STAR_TABLES.items()
}


def publish_to_catalog(
    spark: SparkSession, database: str, location: str, paths: Mapping[str, str]
) -> None:
    """Atomically point all ``<database>.<table>`` views at the files in ``paths``.

    Creates the database at ``location`` if it does not exist.
    """
    view_names = {
        name: f"{_quote_identifier(database)}.{name}"
        for name in (_CURRENT_LOAD, *STAR_TABLES)
    }
    current_view = view_names[_CURRENT_LOAD]
    if not all(map(spark.catalog.tableExists, view_names.values())):
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_text(location)}"
        )
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {current_view} AS {_build_aligned_projection('')}"
        )
        for table, columns in _COLUMN_TYPES.items():
            view_query = f"SELECT {', '.join(columns)} FROM {current_view} WHERE table_name = {_text(table)}"
            spark.sql(f"CREATE OR REPLACE VIEW {view_names[table]} AS {view_query}")
    scans = (
        f"{_build_aligned_projection(name)} FROM parquet.{_quote_identifier(paths[name])}"
        for name in paths
    )
    spark.sql(f"ALTER VIEW {current_view} AS {' UNION ALL '.join(scans)}")


def _build_aligned_projection(table: str) -> str:
    """Build a SELECT of all three tables' columns, with typed nulls for those ``table`` lacks."""
    column_types = {
        name: data_type
        for columns in _COLUMN_TYPES.values()
        for name, data_type in columns.items()
    }
    select_exprs = (
        (
            name
            if name in _COLUMN_TYPES.get(table, ())
            else f"CAST(NULL AS {data_type}) AS {name}"
        )
        for name, data_type in column_types.items()
    )
    return f"SELECT {_text(table)} AS table_name, {', '.join(select_exprs)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
