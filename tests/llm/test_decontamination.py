import itertools
import math
import re

import pytest
from pyspark.sql.functions import broadcast

from paytally.llm import corpus, decontamination, queries
from paytally.llm.decontamination import find_leaks, flag_contaminated, window_sizes
from paytally.llm.simhash import MultiIndex, with_simhash
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)


def make_benchmark_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "item_id long, text string")
    )


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize("most", [1, 6, 63])
def test_simhash_is_bitwise_majority(spark, rng, most):
    rows = [
        ([to_signed_int64(rng.getrandbits(64)) for _ in range(n)],)
        for n in range(most + 1)
    ]
    hashes_df = spark.createDataFrame(rows, "hashes array<long>").selectExpr(
        "*", "hashes AS copy"
    )
    for values, fingerprint in with_simhash(hashes_df, "hashes", most).collect():
        votes = [sum(value >> bit & 1 for value in values) for bit in range(64)]
        assert fingerprint == to_signed_int64(
            sum((2 * n > len(values)) << b for b, n in enumerate(votes))
        )


def test_widest_adder_tree_fits_jit_method_size_limit(spark, capsys):
    df = spark.range(9).selectExpr("id", "sequence(0, id) AS hashes")
    with_simhash(df, "hashes", decontamination.MAX_WINDOW).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )


@pytest.mark.parametrize(
    "radius, blocks", [(3, 4), (7, 4), (9, 4), (1, 4), (7, 3), (7, 2)]
)
def test_multi_index_finds_all_fingerprints_within_radius(spark, rng, radius, blocks):
    stored = [rng.getrandbits(64) for _ in range(300)]
    probes = [
        bits ^ sum(1 << b for b in rng.sample(range(64), radius)) for bits in stored
    ]
    stored_df, probe_df = (
        spark.createDataFrame(
            [(n, to_signed_int64(x)) for n, x in enumerate(fingerprints)],
            "n int, fingerprint long",
        )
        for fingerprints in (stored, probes)
    )
    index = MultiIndex(radius, blocks)
    matched_df = index.stored_keys(stored_df, "1").join(
        broadcast(index.probe_keys(probe_df, "1")), ["key", "n"]
    )
    assert matched_df.select("n").distinct().count() == len(stored)


def test_blocks_are_disjoint_and_cover_hamming_radius():
    for radius, num_blocks in itertools.product(range(12), (2, 3, 4)):
        blocks = MultiIndex(radius, num_blocks).blocks
        bits = [block.start + bit for block in blocks for bit in range(block.bits)]
        assert len(set(bits)) == len(bits) and max(bits) < 64
        assert sum(block.radius + 1 for block in blocks) == radius + 1


def test_key_width_grows_only_when_benchmark_and_corpus_are_large():
    def key_bits(num_stored: int, count_probes) -> int:
        return MultiIndex.cheapest(7, [num_stored] * 5, count_probes).blocks[0].bits

    assert key_bits(200, lambda: pytest.fail("the corpus was measured")) == 16
    assert [key_bits(20_000, lambda n=n: n) for n in (1e4, 1e7, 1e12)] == [16, 22, 32]


def test_wider_keys_find_same_leaks_without_broadcast(spark, rng, monkeypatch, plans):
    items = [generate_text(rng, 20 + n).split() for n in range(8)]
    copies = [
        [*generate_text(rng, 3).split(), *item[:9], "changed", *item[10:]]
        for item in items
    ]
    docs_df = documents(spark, enumerate(map(" ".join, copies)))
    benchmark_df = make_benchmark_df(spark, [*enumerate(map(" ".join, items))])
    expected = sorted(find_leaks(docs_df, benchmark_df).collect())
    monkeypatch.setattr(
        MultiIndex, "cheapest", lambda radius, *_: MultiIndex(radius, 2)
    )
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    leaks_df = find_leaks(docs_df, benchmark_df)
    assert expected and sorted(leaks_df.collect()) == expected
    assert "SortMergeJoin [key#" in plans(leaks_df)


@pytest.mark.parametrize("slack", [0, 0.25, 0.5])
def test_every_item_occurrence_contains_a_full_window(slack):
    sizes = window_sizes(range(1, 127), slack)
    assert len({size.width for size in sizes}) == len(sizes)
    for length in range(1, 127):
        size = [size for size in sizes if size.shortest <= length][-1]
        assert size.width + size.stride - 1 <= length
        assert size.width >= min(length * (1 - slack), decontamination.MAX_WINDOW)


@pytest.mark.parametrize("broadcast_bytes", [0, 10**8])
def test_items_of_any_length_are_found_at_any_position(
    spark, rng, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", broadcast_bytes)
    items = [
        (n, generate_text(rng, n)) for n in [1, 3, 5, 9, 14, 15, 22, 37, 59, 64, 300]
    ]
    rows = [(-1, generate_text(rng, 20_000))]
    expected = set()
    for item_id, text in items:
        for start in range(14):
            rows.append(
                (
                    len(rows),
                    f"{generate_text(rng, start)} {text.upper()}! {generate_text(rng, start % 3)}",
                )
            )
            expected.add((len(rows) - 1, item_id, start, 1.0))
    leaks_df = find_leaks(documents(spark, rows), make_benchmark_df(spark, items))
    actual = set(map(tuple, leaks_df.collect()))
    assert {leak for leak in actual if leak[3] == 1} == expected
    assert {leak[:2] for leak in actual} == {leak[:2] for leak in expected}


def test_similarity_downweights_text_shared_across_items(spark, rng):
    template = generate_text(rng, 10)
    unique_text = generate_text(rng, 50)
    items = [
        (1, f"{template} {unique_text}"),
        (2, f"{template} {generate_text(rng, 50)}"),
    ]
    words = items[0][1].split()
    rows = [
        (1, " ".join([generate_text(rng, 9), *words[:-1], generate_text(rng, 9)])),
        (2, " ".join([generate_text(rng, 9), *words[1:], generate_text(rng, 9)])),
        (3, " ".join(rng.sample(words, len(words)))),
        (4, f"{template} {generate_text(rng, 50)}"),
    ]
    actual = collect_by_id(
        flag_contaminated(documents(spark, rows), make_benchmark_df(spark, items))
    )
    rare_weight = 1 + math.log(2)
    total_weight = 6 + 54 * rare_weight
    assert actual[1].similarity == pytest.approx(
        (total_weight - rare_weight) / total_weight
    )
    assert actual[2].similarity == pytest.approx((total_weight - 1) / total_weight)
    assert [actual[n].contaminated for n in (1, 2, 3, 4)] == [True, True, False, False]


def test_edited_item_detection_approximates_brute_force(spark, rng):
    def max_window_similarity(words: list[str], item: list[str]) -> float:
        def count_covered_words(window: list[str]) -> int:
            shingles = {tuple(window[pos : pos + 5]) for pos in range(len(window) - 4)}
            match_starts = [
                pos
                for pos in range(len(item) - 4)
                if tuple(item[pos : pos + 5]) in shingles
            ]
            return len({pos + offset for pos in match_starts for offset in range(5)})

        return max(
            count_covered_words(words[pos : pos + len(item)])
            for pos in range(len(words))
        ) / len(item)

    items = [generate_text(rng, 16 + n % 45).split() for n in range(180)]
    texts = []
    for doc_id, item in enumerate(items):
        # Change only the middle word in most copies; edit the rest to fall below the leak threshold.
        edit_positions = (
            [len(item) // 2] if doc_id < 135 else range(0, len(item) // 2, 3)
        )
        edited = [
            "changed" if pos in edit_positions else word
            for pos, word in enumerate(item)
        ]
        texts.append(
            [
                *generate_text(rng, rng.randrange(20)).split(),
                *edited,
                *generate_text(rng, 5).split(),
            ]
        )
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    flagged_df = flag_contaminated(
        docs_df, make_benchmark_df(spark, [*enumerate(map(" ".join, items))])
    )
    actual = dict(
        flagged_df.where("contaminated").select("doc_id", "similarity").collect()
    )
    max_similarities = list(map(max_window_similarity, texts, items))
    leak_ids = {
        doc_id
        for doc_id, similarity in enumerate(max_similarities)
        if similarity >= 0.8
    }
    assert leak_ids == set(range(135)) >= set(actual) and len(actual) >= 0.9 * len(
        leak_ids
    )
    assert all(
        similarity <= max_similarities[doc_id] + 1e-9
        for doc_id, similarity in actual.items()
    )


def test_handles_null_empty_and_duplicate_rows(spark, rng, plans):
    item = generate_text(rng, 20)
    items = [(1, item), (1, item), (None, item.title()), (2, None), (3, ""), (4, "?!")]
    rows = [(1, item), (1, item), (2, None), (3, ""), (4, "?!"), (None, item)]
    result_df = flag_contaminated(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert sorted(map(tuple, result_df.collect()), key=str) == [
        (1, True, 2, 1.0),
        (1, True, 2, 1.0),
        *((doc_id, False, 0, 0.0) for doc_id in (2, 3, 4, None)),
    ]
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plans(result_df))


def test_handles_empty_tables(spark):
    assert (
        flag_contaminated(
            documents(spark, []), make_benchmark_df(spark, [(1, "a b")])
        ).collect()
        == []
    )
    clean_df = flag_contaminated(
        documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert [row.contaminated for row in clean_df.collect()] == [False]


def test_sample_leaks_match_substring_search(spark, sample_dir):
    def read_normalized_texts(table_name: str) -> list[tuple[int, str]]:
        rows = queries.read_table(spark, sample_dir, table_name).collect()
        return [
            (row[0], " ".join(re.findall(r"[^\W_]+", row.text.upper()))) for row in rows
        ]

    items = [text for _, text in read_normalized_texts("benchmark")]
    expected = {
        doc_id
        for doc_id, text in read_normalized_texts("documents")
        if any(item in text for item in items)
    }
    contaminated_df = queries.decontamination(spark, sample_dir).where("contaminated")
    assert expected and set(collect_by_id(contaminated_df)) == expected
