"""Quarantine invalid rows, with the details needed to repair them, and pass valid rows through."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, when

from quotemill.operators.quality import violated_rules
from quotemill.operators.responses import VALUE_TEXT_COLUMNS, with_typed_values
from quotemill.sources.outputs import write_split_tables


class ValidationResult(NamedTuple):
    """The clean and quarantine tables. Field names are also the output directory names."""

    clean: DataFrame
    quarantine: DataFrame


def cast_and_validate_entries(entries: DataFrame, path: str) -> ValidationResult:
    """Write entries as typed bars; those without a valid date are quarantined with their raw text."""
    raw_columns = ("date_text", *VALUE_TEXT_COLUMNS)
    has_valid_date = col("date").isNotNull()
    typed = with_typed_values(entries).withColumns(
        {name: when(~has_valid_date, col(name)) for name in raw_columns}
    )
    clean, quarantine = write_split_tables(
        typed, path, has_valid_date, ValidationResult._fields
    )
    return ValidationResult(clean.drop(*raw_columns), quarantine)


def validate_updates(updates: DataFrame, path: str) -> ValidationResult:
    """Deduplicate and write updates, quarantining invalid rows with the ``rules`` they violate."""
    validated = updates.distinct().withColumn("rules", violated_rules())
    clean, quarantine = write_split_tables(
        validated, path, size("rules") == 0, ValidationResult._fields
    )
    return ValidationResult(clean.drop("rules"), quarantine)
