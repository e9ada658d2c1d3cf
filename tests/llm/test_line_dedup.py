import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from paytally.llm import edit_join
from paytally.llm.edit_distance import (
    banded_edit_distance,
    bigram_parity,
    passes_parity_filter,
)
from paytally.llm.line_dedup import dedup_lines, without_repeated_lines
from tests.llm.support import collect_by_id, documents, generate_text


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def apply_random_edits(rng, text: str, num_edits: int, alphabet: str = "abé😀") -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


def brute_force(rows, max_edits: int, min_length: int) -> dict[int, str]:
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        retained_lines = []
        for raw_line in text.split("\n"):
            line = raw_line.strip(" \t\r")
            is_duplicate = line in seen or any(
                min(len(line), len(other)) >= min_length
                and abs(len(line) - len(other)) <= max_edits
                and levenshtein(line, other) <= max_edits
                for other in seen
            )
            seen.add(line)
            if not line or not is_duplicate:
                retained_lines.append(raw_line)
        result[doc_id] = "\n".join(retained_lines)
    return result


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5, 30])
def test_banded_edit_distance_is_exact_up_to_threshold(spark, rng, max_edits):
    originals = ["".join(rng.choices("abé😀", k=rng.randrange(45))) for _ in range(600)]
    pairs = [
        (a, apply_random_edits(rng, a, rng.randrange(2 * max_edits + 3)))
        for a in originals
    ]
    a, b = col("a"), col("b")
    result_df = spark.createDataFrame(pairs, "a string, b string").select(
        a,
        b,
        banded_edit_distance(a, b, max_edits),
        passes_parity_filter(bigram_parity(a), bigram_parity(b), max_edits),
    )
    for x, y, distance, passes_filter in result_df.collect():
        assert distance == min(levenshtein(x, y), max_edits + 1)
        assert passes_filter or distance > max_edits


@pytest.mark.parametrize(
    "max_edits, min_length, block", [(2, 20, 1000), (3, 4, 3), (1, 10, 2)]
)
def test_dedup_lines_matches_brute_force(
    spark, rng, monkeypatch, max_edits, min_length, block
):
    monkeypatch.setattr(edit_join, "LINES_PER_BLOCK", block)
    originals = ["".join(rng.choices("abcé ", k=size)) for size in range(2, 60, 2)]
    rows = [
        (
            doc_id,
            "\n".join(
                apply_random_edits(rng, rng.choice(originals), rng.randrange(5))
                for _ in range(8)
            ),
        )
        for doc_id in rng.sample(range(-500, 500), 70)
    ]
    result_df = dedup_lines(documents(spark, rows), max_edits, min_length)
    assert {row.doc_id: row.text for row in result_df.collect()} == brute_force(
        rows, max_edits, min_length
    )


def test_templated_lines_are_partitioned_by_variable_text(spark, rng, monkeypatch):
    monkeypatch.setattr(edit_join, "LINES_PER_BLOCK", 50)
    max_block_ids = []
    original_match = edit_join._with_earlier_match

    def match_spy(probes, postings, max_edits):
        max_block_ids.append(probes.agg(F.max("block")).first()[0])
        return original_match(probes, postings, max_edits)

    monkeypatch.setattr(edit_join, "_with_earlier_match", match_spy)
    prefix = generate_text(rng, 20)
    suffix = generate_text(rng, 9)
    lines = [f"{prefix} {generate_text(rng, 3)} {suffix}" for _ in range(3_000)]
    lines += [apply_random_edits(rng, line, 2, "XYZ") for line in lines[::100]]
    result_df = dedup_lines(documents(spark, enumerate(lines)))
    assert sorted(collect_by_id(result_df.where("text = ''"))) == list(
        range(3_000, 3_030)
    )
    assert max_block_ids == [0, 0]


def test_edge_case_rows_have_expected_text_and_counts(spark, rng, plans):
    long_text = generate_text(rng, 30_000)
    footer = "All rights reserved, 2024 edition"
    rows = [
        (1, f"{footer}\n\nyes\n{long_text}"),
        (2, f"  {footer}\r\n\nyet\n{footer.replace('24', '31')}\nyes"),
        (2, f"  {footer}\r\n\nyet\n{footer.replace('24', '31')}\nyes"),
        (3, None),
        (4, ""),
        (2**62, f"x{long_text}y"),
        (None, footer),
    ]
    result_df = dedup_lines(documents(spark, rows))
    assert result_df.count() == len(rows)
    assert {
        doc_id: tuple(row)[1:] for doc_id, row in collect_by_id(result_df).items()
    } == {
        1: (rows[0][1], 4, 0, 0),
        2: ("\nyet", 5, 2, 1),
        3: ("", 1, 0, 0),
        4: ("", 1, 0, 0),
        2**62: ("", 1, 0, 1),
        None: (footer, 1, 0, 0),
    }
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans(result_df))


@pytest.mark.parametrize("dedup", [dedup_lines, without_repeated_lines])
def test_texts_sharing_a_doc_id_keep_their_own_lines(spark, rng, dedup):
    footer, shared, first, second, third = (generate_text(rng, 5) for _ in range(5))
    rows = [
        (1, footer),
        (2, f"{footer}\n{first}\n{footer}!"),
        (2, f"{second}\n{footer}\n{third}"),
    ]
    rows += [(2, None), (3, shared), (3, f"{shared} ")]
    result_df = dedup(documents(spark, rows)).selectExpr("doc_id", "trim(text)")
    assert sorted(map(tuple, result_df.collect())) == sorted(
        [
            (1, footer),
            (2, first),
            (2, f"{second}\n{third}"),
            (2, ""),
            (3, shared),
            (3, ""),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
