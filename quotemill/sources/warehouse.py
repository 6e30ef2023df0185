"""Storage for the star schema.

Surrogate keys change between loads, so facts must never be read with another load's dimensions.
Each load stages its tables under ``loads/<load id>``, invisible to readers, and then publishes
them atomically in a single commit.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.star import Star
from quotemill.schemas import STAR_TABLES
from quotemill.sources.catalog import publish_to_catalog
from quotemill.sources.files import CommitLog, Folder, escape_glob, unique_name

# Commit entry key listing superseded folders that catalog tables may still reference.
CATALOG_REFERENCED = "still_named"


class Warehouse:
    """The three star schema tables, stored in one folder and published atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self._log = CommitLog(self._folder)

    def load_id(self) -> str | None:
        """Return the ID of the published load, or None if nothing has been published."""
        return self._log.latest().get("load_id")

    def run_date(self) -> date | None:
        """Return the published load's run date, or None if it did not come from a nightly run."""
        iso_date = self._log.latest().get("run_date")
        return date.fromisoformat(iso_date) if iso_date else None

    def read(self) -> Star:
        """Read a snapshot of the published tables. Later loads do not affect the result."""
        folders = self._published()["folders"]
        return Star(
            **{table: self._scan(table, folders[table]) for table in STAR_TABLES}
        )

    def stage(self, load_id: str, table: str, df: DataFrame) -> DataFrame:
        """Stage one table of a load, unless an earlier attempt completed it, and read it back."""
        folder = self._staged(load_id, table)
        if folder is None:
            folder = f"loads/{load_id}/{table}/{unique_name()}"
            df.write.parquet(f"{self._folder.path}/{folder}")
            self._folder.write_text(f"loads/{load_id}/{table}.done", folder)
        return self._scan(table, [folder])

    def is_staged(self, load_id: str) -> bool:
        """Return whether all three tables of a load are fully staged."""
        return all(self._staged(load_id, table) for table in STAR_TABLES)

    def publish(self, load_id: str, run_date: date | None = None) -> None:
        """Publish a fully staged load, replacing all three tables."""
        staged_folders = self._require_staged(load_id, STAR_TABLES)
        iso_date = run_date and run_date.isoformat()
        self._switch(
            self._log.latest(),
            load_id=load_id,
            run_date=iso_date,
            folders=staged_folders,
        )

    def extend(self, base_load_id: str, load_id: str, tables: Iterable[str]) -> None:
        """Append the staged rows of ``tables`` to the published load ``base_load_id``.

        The staged rows must continue that load's surrogate keys.
        """
        base_entry = self._published()
        if base_entry["load_id"] != base_load_id:
            raise RuntimeError(
                f"load {base_load_id} was replaced while it was being extended"
            )
        staged_folders = self._require_staged(load_id, tables)
        updated_folders = {
            table: folders + staged_folders.get(table, [])
            for table, folders in base_entry["folders"].items()
        }
        self._switch(base_entry, load_id=load_id, folders=updated_folders)

    def databases(self) -> list[str]:
        """List the Spark catalog databases in which the tables are registered."""
        return self._log.latest().get("databases", [])

    def register(self, database: str) -> None:
        """Register the tables as ``<database>.<table>`` for the current and all later loads."""
        entry = self._published()
        if database not in self.databases():
            self._log.commit(entry, databases=[*self.databases(), database])
        self.update_names()

    def update_names(self) -> None:
        """Point the catalog tables at the published load, switching all three at once."""
        entry = self._published()
        paths = {
            table: self._pattern(folders) for table, folders in entry["folders"].items()
        }
        for database in entry.get("databases", []):
            publish_to_catalog(
                self.spark, database, f"{self._folder.path}/_catalog", paths
            )
        if entry.get(CATALOG_REFERENCED):
            self._log.commit(entry, **{CATALOG_REFERENCED: []})

    def _switch(self, base_entry: dict, **changes) -> None:
        """Commit a load, keeping the previous folders referenced until the catalog is updated."""
        if base_entry.get("databases"):
            previous_folders = {
                folder
                for folders in base_entry["folders"].values()
                for folder in folders
            }
            changes[CATALOG_REFERENCED] = sorted(
                {*base_entry.get(CATALOG_REFERENCED, []), *previous_folders}
            )
        self._log.commit(base_entry, **changes)
        self.update_names()

    def _pattern(self, folders: list[str]) -> str:
        return f"{escape_glob(self._folder.path)}/{{{','.join(folders)}}}"

    def _published(self) -> dict:
        entry = self._log.latest()
        if entry["version"] == 0:
            raise FileNotFoundError(
                f"no load has been published in {self._folder.path}"
            )
        return entry

    def _staged(self, load_id: str, table: str) -> str | None:
        marker = f"loads/{load_id}/{table}.done"
        return self._folder.read_text(marker) if self._folder.exists(marker) else None

    def _require_staged(
        self, load_id: str, tables: Iterable[str]
    ) -> dict[str, list[str]]:
        folders = {table: self._staged(load_id, table) for table in tables}
        if missing_tables := [
            table for table, folder in folders.items() if folder is None
        ]:
            raise FileNotFoundError(
                f"load {load_id} has not staged {', '.join(missing_tables)}"
            )
        return {table: [folder] for table, folder in folders.items()}

    def _scan(self, table: str, folders: list[str]) -> DataFrame:
        paths = [f"{self._folder.path}/{folder}" for folder in folders]
        return self.spark.read.schema(STAR_TABLES[table]).parquet(*paths)
