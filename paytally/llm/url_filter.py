"""URL filtering with allow and block rules, falling back to boosted trees when none match.

Everything, including training, runs as DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, translate

from paytally.llm.boosting import Boosting
from paytally.llm.corpus import stage
from paytally.operators.joins import lookup

_CHAR_FREQUENCY = "(1 - length(replace(url, c)) / length(url))"
LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "host_depth": "regexp_count(host, '[.]')",
    "host_hyphens": "regexp_count(host, '-')",
    "path_depth": "regexp_count(path, '/[^/]')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "entropy": f"""aggregate(array_remove(array_distinct(split(url, '')), ''), 0D,
                             (bits, c) -> bits - {_CHAR_FREQUENCY} * log2({_CHAR_FREQUENCY}))""",
    "parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)'), '[^&]+')",
}
# Each suffix gives two features: its share of all URLs, and how often it is labelled as blocked.
SUFFIXES = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "site": "substring_index(host, '.', -3)",
    "extension": "regexp_extract(path, '[.]([^./]+)$')",
}
FEATURES = [
    *LEXICAL_FEATURES,
    *(
        f"{suffix}_{metric}"
        for suffix in SUFFIXES
        for metric in ("share", "block_rate")
    ),
]

_FOLDS = 5
_HOST_PATH_PATTERN = "'://([^/?#]*)([^?#]*)'"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    labelled: DataFrame | None = None,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and the model's `block_score` per row.

    `rules` has `host`, `path` and `verdict` (allow or block). A rule matches URLs on its host and
    subdomains by path prefix. The longest match wins, and ties go to a block rule. Rules containing
    nulls are ignored. Unmatched URLs are blocked if their score exceeds 0.5.

    The model is trained on all URLs that match a rule, plus `labelled` (`url`, `verdict`). Blocking
    a path does not block its host, so unmatched URLs on that host are used as allowed examples.
    With no examples, the model allows everything. URLs are never truncated; one that is null or has
    no "://" gets an empty host and path. Duplicate rows and rows with a null `page_id` are
    classified like any other.
    """
    pages_with_rules = _apply_rules(_parse_urls(pages.select("page_id", "url")), rules)
    urls = pages_with_rules.selectExpr("*", "true AS is_page")
    if labelled is not None:
        urls = urls.unionByName(_parse_urls(labelled.select("url", "verdict")), True)
    label_expr = "nvl(verdict = 'block', IF(spared, false, NULL)) AS label"
    features = stage(_with_features(stage(urls.selectExpr("*", label_expr))))
    model = boosting.fit(features.filter("label IS NOT NULL"), FEATURES)
    return (
        features.filter("is_page")
        .withColumn("block_score", model.probability())
        .selectExpr(
            *("page_id", "host", "path", "rule"),
            "nvl(verdict, IF(block_score > 0.5, 'block', 'allow')) AS verdict",
            "block_score",
        )
    )


def _parse_urls(df: DataFrame) -> DataFrame:
    host = expr(f"regexp_extract(url, {_HOST_PATH_PATTERN}, 1)")
    return df.withColumn("url", expr("nvl(url, '')")).withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": expr(f"regexp_extract(url, {_HOST_PATH_PATTERN}, 2)"),
        }
    )


def _apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching `rule`, its `verdict` and the `spared` flag to each URL.

    `spared` is true when no rule matches the URL but another path on its host is blocked.
    Host suffixes are used as join keys, so rule lists can be large.
    """
    rules = stage(
        rules.selectExpr("host AS ending", "path AS prefix", "verdict")
        .dropna()
        .distinct()
    )
    max_depth = rules.agg(expr("max(regexp_count(ending, '[.]')) + 1")).first()[0] or 1
    host_suffixes = ", ".join(
        f"substring_index(host, '.', -{n + 1})" for n in range(max_depth)
    )
    best_matches = (
        urls.selectExpr(
            "host", "path", f"explode(array_distinct(array({host_suffixes}))) AS ending"
        )
        .join(rules, "ending")
        .selectExpr("*", "ending || prefix AS rule", "startswith(path, prefix) AS fits")
        .filter("fits OR verdict = 'block' AND length(prefix) > 1")
        .groupBy("host", "path")
        .agg(expr("max(IF(fits, struct(length(rule), verdict, rule), NULL)) AS best"))
        .selectExpr(
            "host", "path", "best.rule", "best.verdict", "best IS NULL AS spared"
        )
    )
    return lookup(urls, best_matches, ["host", "path"])


def _with_features(urls: DataFrame) -> DataFrame:
    """Add lexical and suffix features, using out-of-fold block rates to avoid target leakage."""
    enriched = urls.selectExpr(
        "*",
        f"pmod(xxhash64(url), {_FOLDS}) AS fold",
        *(f"{sql} AS {suffix}" for suffix, sql in SUFFIXES.items()),
    )
    suffix_window = "OVER (PARTITION BY kind, suffix)"
    statistics = stage(
        enriched.unpivot(["fold", "label"], list(SUFFIXES), "kind", "suffix")
        .groupBy("kind", "suffix", "fold")
        .agg(
            *map(
                expr,
                [
                    "count(*) AS n",
                    "count(label) AS known",
                    "count_if(label) AS blocked",
                ],
            )
        )
        .selectExpr(
            *("kind", "suffix", "fold"),
            f"sum(n) {suffix_window} / {max(urls.count(), 1)} AS share",
            f"""(sum(blocked) {suffix_window} - blocked + 1)
                / (sum(known) {suffix_window} - known + 2) AS block_rate""",
        )
    )
    for suffix in SUFFIXES:
        suffix_stats = statistics.filter(col("kind") == suffix).drop("kind")
        suffix_stats = suffix_stats.toDF(
            suffix, "fold", f"{suffix}_share", f"{suffix}_block_rate"
        )
        enriched = enriched.join(suffix_stats, [suffix, "fold"], "left")
    return enriched.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in LEXICAL_FEATURES.items())
    )
