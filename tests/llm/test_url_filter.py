import re

import numpy as np
import pytest

from paytally.llm.boosting import Boosting
from paytally.llm.queries import URL_RULES
from paytally.llm.url_filter import LEXICAL_FEATURES, filter_urls
from tests.llm.support import collect_by_id, generate_text, add_conflicting_columns


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(list(rows), "page_id long, url string")
    )


def make_rules_df(spark, rows):
    return spark.createDataFrame(rows, "host string, path string, verdict string")


def test_longest_matching_rule_takes_precedence(spark, plans):
    cases = {
        "http://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "://net/\n": ("net", "/\n", "net/", "block"),
        "a://É.org/fr/b://c": ("É.org", "/fr/b://c", "org/fr/", "allow"),
        "http://example.com/de/" + "x" * 100_000: ("example.com",),
        "http://example.net?/en/": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "http://planet/": ("planet", "/", None),
        "example.net/en/": ("", "", None),
        None: ("", "", None),
    }
    rows = [
        *enumerate(cases),
        (1, "http://example.net/EN/"),
        (None, "http://x.org/fr/"),
    ]
    rules = make_rules_df(spark, [*URL_RULES, URL_RULES[0], (None, "/", "block")])
    result = filter_urls(make_pages_df(spark, rows), rules, boosting=Boosting(trees=1))
    actual = collect_by_id(result, "page_id")
    for page_id, expected in enumerate(cases.values()):
        assert tuple(actual[page_id])[1 : 1 + len(expected)] == expected
        assert actual[page_id].verdict in ("allow", "block")
    assert result.count() == len(rows) and actual[None].verdict == "allow"
    assert not re.search("Python|Arrow|Pandas|UDF|Cartesian|NestedLoop", plans(result))


def test_rule_selection_matches_brute_force_and_blocks_on_ties(spark, rng):
    def random_location() -> tuple[str, str]:
        return ".".join(
            rng.choices("ab", k=rng.randint(1, 3))
        ), "/" + "x" * rng.randrange(4)

    rules = [(*random_location(), rng.choice(["allow", "block"])) for _ in range(14)]
    rules += [("tie.c", "/", "allow"), ("c", "/xxxx", "block")]
    locations = [*(random_location() for _ in range(150)), ("tie.c", "/xxxx")]
    urls = make_pages_df(
        spark, ((n, f"http://{host}{path}") for n, (host, path) in enumerate(locations))
    )
    actual = collect_by_id(
        filter_urls(urls, make_rules_df(spark, rules), boosting=Boosting(trees=0)),
        "page_id",
    )
    for n, (host, path) in enumerate(locations):
        matches = [
            (len(suffix + prefix), verdict, suffix + prefix)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        _, verdict, rule = max(matches, default=(0, actual[n].verdict, None))
        assert (actual[n].verdict, actual[n].rule) == (verdict, rule)
    assert actual[150].verdict == "block"


def test_path_rule_does_not_block_entire_host(spark, rng):
    hosts = ("a.com", "b.org")
    langs = ["de", "fr", "en", "es", "it"] * 20
    urls = [
        f"http://{host}/{lang}/{generate_text(rng, 1)}"
        for host in hosts
        for lang in langs
    ]
    rules = make_rules_df(
        spark, [("a.com", "/de/", "block"), ("b.org", "/fr/", "allow")]
    )
    result = filter_urls(
        make_pages_df(spark, enumerate(urls)),
        rules,
        boosting=Boosting(trees=2, depth=1),
    )
    assert {row.rule for row in result.where("verdict = 'block'").collect()} == {
        "a.com/de/"
    }


def test_boosting_matches_reference_with_exhaustive_split_search(spark, rng):
    x = np.array([[rng.randrange(5) for _ in "abc"] for _ in range(400)])
    y = np.array([a * b + rng.randrange(6) > 7 for a, b, _ in x])
    margins = np.full(len(y), np.log((y.sum() + 1) / ((~y).sum() + 1)))
    for _ in range(2):
        p, leaves = 1 / (1 + np.exp(-margins)), np.zeros(len(y), int)

        def sum_grad_hess(leaves):
            return np.bincount(leaves, p - y), np.bincount(leaves, p * (1 - p)) + 1

        for _ in range(2):
            splits = (
                2 * leaves + (column > threshold)
                for column in x.T
                for threshold in range(5)
            )
            leaves = max(
                splits,
                key=lambda split: (
                    sum_grad_hess(split)[0] ** 2 / sum_grad_hess(split)[1]
                ).sum(),
            )
        margins -= 0.5 * np.divide(*sum_grad_hess(leaves))[leaves]
    rows = [(*features, label) for features, label in zip(x.tolist(), y.tolist())]
    examples = spark.createDataFrame(rows, "a int, b int, c int, label boolean")
    model = Boosting(trees=2, depth=2).fit(examples, "abc")
    actual = [
        probability for (probability,) in examples.select(model.probability()).collect()
    ]
    assert actual == pytest.approx(1 / (1 + np.exp(-margins)), abs=1e-4)


def test_lexical_features_match_manual_calculation(spark):
    df = spark.sql("SELECT '1?a&bbbb' AS url, 'x-y.z' AS host, '/p//q/' AS path")
    features = df.selectExpr(
        *(f"{sql} AS {name}" for name, sql in LEXICAL_FEATURES.items())
    )
    assert tuple(features.first()) == pytest.approx((8, 5, 1, 1, 2, 0.125, 2.0, 2))


def test_model_generalizes_to_unseen_hosts(spark, rng):
    def make_url(numbered: bool, tracked: bool) -> str:
        page = (
            str(rng.getrandbits(60))
            if numbered
            else generate_text(rng, 3).replace(" ", "-")
        )
        return f"http://{generate_text(rng, 1)}.example/{page}{'?a=b&c=d&e=f' if tracked else ''}"

    # Synthetic labels: only numbered pages with tracking parameters are spam.
    url_flags = [(rng.random() < 0.6, rng.random() < 0.6) for _ in range(900)]
    rows = [
        (make_url(*flags), "block" if all(flags) else "allow") for flags in url_flags
    ]
    train_df = spark.createDataFrame(rows[300:], "url string, verdict string")
    test_df = make_pages_df(spark, enumerate(url for url, _ in rows[:300]))
    actual = collect_by_id(
        filter_urls(test_df, make_rules_df(spark, []), train_df, Boosting(trees=4)),
        "page_id",
    )
    assert len(actual) == 300
    assert sum(actual[n].verdict == rows[n][1] for n in actual) >= 295


def test_handles_empty_inputs(spark):
    assert (
        filter_urls(make_pages_df(spark, []), make_rules_df(spark, URL_RULES)).collect()
        == []
    )
    assert (
        filter_urls(make_pages_df(spark, [(1, "http://a/")]), make_rules_df(spark, []))
        .first()
        .verdict
        == "allow"
    )
