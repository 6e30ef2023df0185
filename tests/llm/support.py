"""Test helpers for building and querying small text tables."""

import random

import duckdb
from pyspark.sql.functions import lit

from quotemill.llm.tables import TEXT_TABLES
from quotemill.session import create_small_dataframe

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row score label draw word bit bits stays text_key found words root copies n_shingles set_id "
    "host known part place speaker turns original sha256 fingerprint ids count _salt a.b"
).split()


def make_docs_df(spark, rows):
    """Create a DataFrame of ``doc_id`` and ``text``, plus extra columns operators must ignore."""
    return with_conflicting_columns(
        create_small_dataframe(spark, list(rows), "doc_id BIGINT, text STRING")
    )


def make_text_table(spark, name, rows=()):
    """Create a DataFrame for the named text table, plus extra columns operators must ignore."""
    return with_conflicting_columns(
        create_small_dataframe(spark, list(rows), TEXT_TABLES[name])
    )


def with_conflicting_columns(df):
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def generate_words(
    count, seed=0, syllables="ba ke li mo nu ra se ti vo zu ha de".split()
):
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(n_words, seed=0, **word_options):
    """Generate text in a synthetic language, split into ten-word sentences."""
    words = generate_words(n_words, seed, **word_options)
    sentences = (" ".join(words[start : start + 10]) for start in range(0, n_words, 10))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def run_text_sql(sql, data_dir):
    """Run a DuckDB query over the text tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TEXT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
