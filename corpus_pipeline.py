"""Five-stage pipeline from raw documents to training tokens. See `paytally.llm.stages`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paytally.llm import stages

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("line_dedup", stages.drop_repeated_lines),
    ("near_dedup", stages.drop_near_duplicates),
    ("decontamination", stages.drop_contaminated),
    ("bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents` in `sf_dir`, which also contains `labels` and `benchmark`."""
    return stages.run_stages(spark, STAGES, sf_dir)
