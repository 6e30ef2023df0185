"""A persistent company dimension with stable surrogate keys, updated from registry edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from quotemill.operators.ordering import with_global_row_number
from quotemill.operators.registry import EDIT_ORDER
from quotemill.operators.star import dim_company, sector_or_unknown
from quotemill.schemas import STAR_TABLES
from quotemill.sources.incremental import MergedTable

_EDIT_TYPE = "STRUCT<edited_at: TIMESTAMP_NTZ, edit_id: BIGINT>"
_SCHEMA = f"{STAR_TABLES['dim_company']}, is_active BOOLEAN, described_by {_EDIT_TYPE}, last_edit {_EDIT_TYPE}"


class CompanyDimension:
    """Company dimension that tracks each row's latest edits, so older edits cannot overwrite them.

    The removal of an unknown symbol is stored as a tombstone, with no id and hidden from readers,
    in case the corresponding listing arrives late.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._table = MergedTable(spark, root, _SCHEMA, ["symbol"], _resolve)

    def read(self) -> DataFrame:
        """Return every company that was ever listed, with its ``is_active`` flag."""
        return (
            self._table.read()
            .dropna(subset="symbol_id")
            .drop("described_by", "last_edit")
        )

    def start_from(self, companies: DataFrame, sectors: DataFrame) -> None:
        """Load the initial registry snapshot, unless the dimension already exists."""
        if self._table.version() == 0:
            null_edit = lit(None).cast(_EDIT_TYPE)
            defaults = {
                "is_active": lit(True),
                "described_by": null_edit,
                "last_edit": null_edit,
            }
            self._table.append(dim_company(companies, sectors).withColumns(defaults))

    def merge(self, edits: DataFrame) -> None:
        """Apply edits, assigning sequential ids to new symbols in order of first listing."""
        edit_version = struct(*EDIT_ORDER)
        is_listing = ~col("is_removal")
        changes = edits.select(
            lit(None).cast("bigint").alias("symbol_id"),
            "symbol",
            "company_name",
            sector_or_unknown(),
            is_listing.alias("is_active"),
            when(is_listing, edit_version).alias("described_by"),
            edit_version.alias("last_edit"),
        )
        latest_changes = _resolve(changes).drop("symbol_id")
        new_ids = self._new_ids(edits.filter(is_listing))
        self._table.merge_resolved(latest_changes.join(new_ids, "symbol", "left"))

    def _new_ids(self, listings: DataFrame) -> DataFrame:
        existing = self.read()
        max_id = existing.agg(F.max("symbol_id")).first()[0] or 0
        first_listings = listings.groupBy("symbol").agg(
            F.min("edit_id").alias("edit_id")
        )
        numbered = with_global_row_number(
            first_listings.join(existing, "symbol", "left_anti"), ["edit_id"], "n"
        )
        return numbered.select("symbol", (col("n") + max_id).alias("symbol_id"))


def _resolve(rows: DataFrame) -> DataFrame:
    """Merge rows into one per symbol, keeping the latest description and status.

    If no edit has set the description, the initial row wins the tie on its non-null ``symbol_id``.
    """
    description = max_by(
        struct("company_name", "sector", "described_by"),
        struct("described_by", "symbol_id"),
    )
    status = max_by(struct("is_active", "last_edit"), struct("last_edit"))
    return (
        rows.groupBy("symbol")
        .agg(
            F.max("symbol_id").alias("symbol_id"),
            description.alias("description"),
            status.alias("status"),
        )
        .select("symbol_id", "symbol", "description.*", "status.*")
    )
