"""From raw documents to the token ids of a clean training corpus."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm import stages

STAGES = [
    ("toxicity", stages.without_toxic),
    ("near_duplicates", stages.without_near_duplicates),
    ("decontamination", stages.without_benchmark),
    ("personal_data", stages.without_personal_data),
    ("tokens", stages.as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table in ``sf_dir``."""
    return stages.run_stages(spark, sf_dir, STAGES)
