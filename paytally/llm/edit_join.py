"""Edit-distance self-join that finds near-duplicate lines using only DataFrame operations.

This is a segment-partition join (Li et al., "Pass-Join", VLDB 2012). Each line is split into
`max_edits` + 1 segments, so at least one is unaffected by the edits. Segments are indexed by length
class and position, and every line probes that index with the substrings at the few offsets where
an unedited segment can appear. Only hashes are shuffled until two lines share a segment, and pairs
are never materialized: a semi join stops at the first match with an earlier line.

The lines that share a join key form a candidate group (`crowd`), which is divided into blocks. If
they are all similar, comparing against one block resolves the group. Otherwise their shared text
is removed and the remainders, which must meet the same edit threshold, are segmented again. Only
groups that are still unresolved after several rounds are compared block by block.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, left, lit, percentile_approx, right, when

from paytally.llm.corpus import stage
from paytally.llm.edit_distance import (
    banded_edit_distance,
    bigram_parity,
    passes_parity_filter,
    common_affix_length,
)
from paytally.operators.joins import lookup

LINES_PER_BLOCK = 1_000
MAX_REPARTITIONS = 3


@dataclass(frozen=True)
class Segmentation:
    """Segmentation scheme for strings of at least `min_length` characters.

    Each length class covers `class_width` lengths and has a fixed segment width. Half the segments
    are anchored to the start of the string and half to the end. Some segment i is unedited, with at
    most i edits before it and `max_edits` - i after it, which bounds its shift from its anchor.
    """

    max_edits: int
    min_length: int
    class_width: int

    def with_keys(self, df: DataFrame, text: str) -> DataFrame:
        """Replace `text` with its probe `keys`, scoped to its `crowd`, own segments first."""
        # UTF-32 is fixed-width, so substrings can be located without scanning the string.
        key = "xxhash64(crowd, {of_class}, {segment}, substr(wide, 4 * ({start}) + 1, 4 * {width}))"
        return (
            df.selectExpr(f"* EXCEPT ({text})", f"encode({text}, 'UTF-32') AS wide")
            .selectExpr("*", "int(length(wide) div 4) AS chars")
            .selectExpr("* EXCEPT (wide, chars)", f"{self._per_probe(key)} AS keys")
        )

    def without_probe(self, df: DataFrame, text: str) -> DataFrame:
        """Remove from `text` the substring that produced the probe key at index `number`."""
        spans = self._per_probe("array({start} + 1, {width})")
        return (
            df.selectExpr("*", f"length({text}) AS chars")
            .selectExpr("* EXCEPT (chars)", f"get({spans}, number) AS span")
            .withColumn(text, expr(f"overlay({text}, '', span[0], span[1])"))
            .drop("span")
        )

    def _per_probe(self, template: str) -> str:
        """Build a SQL array with one entry per probe of a string of `chars` characters."""
        edits = self.max_edits

        def render_probe(class_id: str, segment: int, shift: int) -> str:
            width = f"int(({self.min_length} + {class_id} * {self.class_width}) div {edits + 1})"
            from_end = edits + 1 - segment
            pos = (
                f"{segment} * {width}"
                if segment < from_end
                else f"chars - {from_end} * {width}"
            )
            return template.format(
                of_class=class_id,
                segment=segment,
                start=f"{pos} + {shift}",
                width=width,
            )

        def render_array(class_id: str) -> str:
            probes = (
                render_probe(class_id, segment, shift)
                for shift in sorted(range(-edits, edits + 1), key=abs)
                for segment in range(abs(shift), edits + 1 - abs(shift))
            )
            return f"array({', '.join(probes)})"

        own_class, min_class, max_class = (
            f"int(greatest(chars + {delta - self.min_length}, 0) div {self.class_width})"
            for delta in (0, -edits, edits)
        )
        return f"""CASE WHEN chars < {self.min_length} THEN array()
                        WHEN {min_class} = {max_class} THEN {render_array(own_class)}
                        ELSE {render_array(own_class)} || {render_array(f"({min_class} + {max_class} - {own_class})")} END"""


def find_near_duplicate_lines(
    keyed_df: DataFrame,
    read_lines: Callable[[DataFrame], DataFrame],
    segmentation: Segmentation,
) -> DataFrame:
    """Return the `place` of each near duplicate of an earlier line, possibly more than once.

    `keyed_df` has one row per distinct line, with its `place`, a constant `crowd`, and the `keys`
    from `segmentation`. `read_lines` must return one row per distinct place, with its `line`.
    """
    max_edits = segmentation.max_edits
    candidates = _find_candidate_matches(keyed_df, max_edits + 1)
    filter_cols = {"size": F.length("line"), "sketch": bigram_parity(col("line"))}
    candidate_lines = stage(
        read_lines(candidates.select("place")).withColumns(filter_cols)
    )
    members = candidates.join(candidate_lines, "place").withColumn("rest", col("line"))
    matched = members.select("place").limit(0)
    for repartitions in count():
        probes = members.filter("has_earlier").join(matched, "place", "anti")
        new_matches = _with_earlier_match(
            probes.withColumn("block", lit(0)), members, max_edits
        )
        matched = matched.union(stage(new_matches))
        unresolved = candidates.filter("has_earlier AND blocks > 1").join(
            matched, "place", "anti"
        )
        hot_keys = stage(unresolved.select("key").distinct())
        if hot_keys.isEmpty():
            return matched
        if repartitions == MAX_REPARTITIONS:
            break
        remainders = stage(
            _strip_shared_segments(
                lookup(members, hot_keys, ["key"], "inner"), segmentation
            )
        )
        segmentation = Segmentation(
            max_edits, min_length=0, class_width=2 * max_edits + 1
        )
        candidates = _find_candidate_matches(
            segmentation.with_keys(remainders, "rest"), max_edits + 1
        )
        members = candidates.join(remainders, ["crowd", "place"])
    retries = probes.filter("blocks > 1").join(matched, "place", "anti")
    retries = retries.withColumn("block", expr("explode(sequence(1, blocks - 1))"))
    return matched.union(stage(_with_earlier_match(retries, members, max_edits)))


def _find_candidate_matches(keyed_df: DataFrame, num_segments: int) -> DataFrame:
    """Return the probes that hit an earlier line's key, plus the first line of each such key.

    A probe for a line's own segment doubles as its posting, in one `block` of the key's `blocks`.
    """
    fields = keyed_df.select("place.*").columns
    place_sql = ", ".join(fields)
    probes = keyed_df.selectExpr(
        "crowd", "place.*", "posexplode(keys) AS (number, key)"
    )
    index = (
        probes.filter(f"number < {num_segments}")
        .groupBy("key")
        .agg(
            expr(f"min(struct({place_sql}, number)) AS first"),
            expr(f"int(ceil(count(*) / {LINES_PER_BLOCK})) AS blocks"),
        )
    )
    is_later = f"({place_sql}) > ({', '.join(f'first.{name}' for name in fields)})"
    hits = stage(lookup(probes, index, ["key"], "inner").filter(is_later))
    first_postings = hits.select("key", "crowd", "blocks", "first.*").distinct()
    columns = ["key", "crowd", "blocks", "number", f"struct({place_sql}) AS place"]
    block_sql = (
        f"IF(number < {num_segments}, pmod(hash({place_sql}), blocks), NULL) AS block"
    )
    return hits.selectExpr(*columns, block_sql, "true AS has_earlier").union(
        first_postings.selectExpr(*columns, "0", "false")
    )


def _strip_shared_segments(members: DataFrame, segmentation: Segmentation) -> DataFrame:
    """Strip each key's shared segment and typical affixes from `rest`, using the key as `crowd`.

    Trimming the same number of characters from two strings never increases their edit distance.
    The trim length only affects how well the group splits, so a few outliers can be ignored.
    """
    members = stage(segmentation.without_probe(members, "rest"))
    samples = members.groupBy("key").agg(
        expr("min_by(rest, xxhash64(place)) AS example")
    )
    pair = (col("rest"), col("example"))
    limit = expr("least(length(rest), length(example))")
    affix_lengths = (common_affix_length(*pair, side, limit) for side in (left, right))
    trim_lengths = stage(
        lookup(members, samples, ["key"], "inner")
        .groupBy("key")
        .agg(*(percentile_approx(length, 0.25) for length in affix_lengths))
        .toDF("key", "head", "tail")
    )
    return (
        lookup(members, trim_lengths, ["key"], "inner")
        .selectExpr(
            *("key AS crowd", "place", "line", "size", "sketch"),
            "substr(rest, head + 1, length(rest) - head - tail) AS rest",
        )
        .distinct()
    )


def _with_earlier_match(
    probes: DataFrame, postings: DataFrame, max_edits: int
) -> DataFrame:
    columns = ["key", "block", "place", "line", "size", "sketch"]
    others = postings.selectExpr(*(f"{name} AS other_{name}" for name in columns))
    prefilter = passes_parity_filter(
        col("sketch"), col("other_sketch"), max_edits
    ) & expr(f"abs(size - other_size) <= {max_edits} AND other_place < place")
    is_match = (
        banded_edit_distance(col("line"), col("other_line"), max_edits) <= max_edits
    )
    same_block = expr("key = other_key AND block = other_block")
    return probes.join(others, same_block & when(prefilter, is_match), "semi").select(
        "place"
    )
