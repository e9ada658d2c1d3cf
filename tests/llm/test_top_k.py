import math

import pytest
from pyspark.errors import PythonException

from paytally.llm import top_k as search
from paytally.llm.top_k import quantize, top_k
from tests.llm.support import add_conflicting_columns


def make_vectors_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


@pytest.mark.parametrize(
    "zeros, block_components", [(1, 1 << 20), (1, 500), (60, 2_000)]
)
def test_top_k_matches_brute_force(spark, rng, monkeypatch, zeros, block_components):
    monkeypatch.setattr(search, "BLOCK_COMPONENTS", block_components)
    monkeypatch.setattr(search, "SCORE_CELLS", 700)
    values = [-2, -1, 1, 2**20, *[0] * zeros]
    rows = [
        (n - 50, rng.choices(values, k=rng.choice([0, 5, 20, 20]))) for n in range(200)
    ]
    queries = [*rows[::9], (999, [1] * 30)]
    expected = [
        (query_id, rank, vec_id, -neg_score)
        for query_id, query in queries
        for rank, (neg_score, vec_id) in enumerate(
            sorted(
                (-sum(a * b for a, b in zip(query, vector)), vec_id)
                for vec_id, vector in rows
                if vec_id != query_id
            )[:5],
            start=1,
        )
    ]
    result = top_k(
        make_vectors_df(spark, queries * 2), make_vectors_df(spark, rows + rows[:30])
    )
    assert sorted(map(tuple, result.collect())) == expected


def test_invalid_embeddings_are_dropped(spark):
    rows = [(1, [0.5, -0.001]), (2, [1.0]), (3, None), (None, [1.0])]
    rows += [
        (4 + n, [1.0, value])
        for n, value in enumerate([None, math.nan, math.inf, -math.inf])
    ]
    valid_df = quantize(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    assert dict(valid_df.collect()) == {1: [128, -1], 2: [256]}
    assert sorted(map(tuple, top_k(valid_df, valid_df).collect())) == [
        (1, 1, 2, 32768),
        (2, 1, 1, 32768),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    df = make_vectors_df(spark, [(1, [1]), (2, None)])
    empty_df = make_vectors_df(spark, [])
    assert [
        top_k(*inputs).count() for inputs in ((df, empty_df), (empty_df, df), (df, df))
    ] == [0, 0, 0]


def test_raises_when_scores_could_overflow(spark):
    df = make_vectors_df(spark, [(1, [2**33]), (2, [2**31]), (3, [1])])
    with pytest.raises(PythonException, match="64 bits"):
        top_k(df, df).collect()
