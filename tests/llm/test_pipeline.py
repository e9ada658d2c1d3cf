import pytest

import corpus_pipeline
from tests.llm.support import add_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, texts, labels, benchmark_items) -> str:
    rows = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in texts]
    tables = {
        "documents": add_conflicting_columns(
            spark.createDataFrame(rows, DOCUMENT_SCHEMA)
        ).selectExpr("*", "1 AS near"),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_empty_input_returns_no_tokens(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
