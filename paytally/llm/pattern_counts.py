"""Count how often each lexical pattern's words occur in a corpus, with or without an identifier."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod

from paytally.llm.corpus import map_texts, stage
from paytally.llm.words import hash_words, split_batches

# Word offsets relative to a pattern's first word. A placeholder between words counts as one word.
_NGRAM_OFFSETS = ((0,), (0, 1), (0, 1, 2), (0, 2))
_BITMAP_SIZE = 1 << 22


def count_occurrences(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return each distinct `pattern` with the number of `occurrences` of its words in all texts.

    A fixed-size bitmap is broadcast to prefilter n-grams. Tasks count the candidates per batch,
    and the totals are joined back to the patterns.
    """
    pattern_keys = stage(
        map_texts(patterns.toDF("text"), _keys, "pattern string, key long")
    )
    bitmap = np.zeros(_BITMAP_SIZE, bool)
    bitmap[
        pattern_keys.select(pmod("key", _BITMAP_SIZE))
        .distinct()
        .toArrow()[0]
        .to_numpy()
    ] = True
    bitmap_bc = docs.sparkSession.sparkContext.broadcast(bitmap)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = hash_words(pc.utf8_lower(batch["text"]), letters_only=True)
            for offsets in _NGRAM_OFFSETS:
                keys = words.shingles(offsets)[words.starts(offsets[-1] + 1)[1]].view(
                    np.int64
                )
                key_counts = np.unique(
                    keys[bitmap_bc.value[keys & (_BITMAP_SIZE - 1)]], return_counts=True
                )
                yield pa.record_batch(list(key_counts), names=["key", "n"])

    totals = (
        docs.select("text")
        .mapInArrow(count_ngrams, "key long, n long")
        .groupBy("key")
        .sum("n")
    )
    return pattern_keys.join(totals.toDF("key", "n"), "key", "left").selectExpr(
        "pattern", "nvl(n, 0) AS occurrences"
    )


def _keys(patterns: pa.RecordBatch) -> Iterator[tuple[str, int]]:
    words = hash_words(patterns["text"])
    keys = {
        offsets: words.shingles(offsets).view(np.int64) for offsets in _NGRAM_OFFSETS
    }
    for pattern, start in zip(patterns["text"].to_pylist(), words.offsets):
        positions = [pos for pos, word in enumerate(pattern.split(" ")) if word != "_"]
        offsets = tuple(pos - positions[0] for pos in positions)
        yield pattern, int(keys[offsets][start + positions[0]])
