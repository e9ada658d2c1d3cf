import hashlib
import os
import struct
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from paytally.llm import queries, words
from paytally.llm.bpe import BpeTokenizer
from paytally.llm.merge_rounds import MergeTable
from tests.llm.support import collect_by_id, documents, generate_text

FRAGMENTS = [
    *" \n\t\x00\x1c\x85\xa0\u180e\u2003'<|>İẞΣ½٣語😀\ufe0f\u0301\u1ac1\ua7cb\U00016ea0",
    *(
        "the",
        "ing",
        "'ll",
        "aaa",
        "ΟΔΟΣ",
        "e\u0301",
        "2024",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


def model_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def test_overlapping_pairs_merge_left_to_right_within_words():
    table = MergeTable(np.array([[0, 0, 2], [2, 2, 3], [0, 1, 4]]))
    tokens, counts = table.merge(
        np.array([0, 0, 0, 0, 0, 1, 0, 0, 0, 1]), np.array([6, 1, 3])
    )
    assert (tokens.tolist(), counts.tolist()) == ([3, 4, 0, 2, 1], [2, 1, 2])
    with pytest.raises(ValueError):
        MergeTable(np.array([[2, 2, 3], [0, 0, 2]]))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_texts_match_huggingface_tokenizer(spark, rng, monkeypatch, name):
    monkeypatch.setattr(words, "BATCH_BYTES", 2_000)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(2_000)]
    texts += [
        "".join(map(chr, range(start, start + 8))) for start in range(0, 0xD800, 8)
    ]
    texts += [
        None,
        "a" * 50_001,
        generate_text(rng, 3_000).replace(" ", ""),
        generate_text(rng, 50_000),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    tokenizer = BpeTokenizer(model_path(name))
    reference = Tokenizer.from_file(model_path(name))
    actual = tokenizer.decode(tokenizer.encode(documents(spark, rows))).collect()
    assert len(actual) == len(rows)
    for (doc_id, text), row in zip(rows, actual):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert tuple(row) == (
            doc_id,
            ids,
            reference.decode(ids, skip_special_tokens=False),
        )


def test_decode_skips_invalid_token_ids(spark):
    tokenizer = BpeTokenizer(model_path("byte_bpe_50k.json"))
    rows = [(1, [64, None, -1, 10**6, 65]), (2, None), (3, [127])]
    decoded_df = tokenizer.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>")
    )
    assert [row.text for row in decoded_df.collect()] == ["ab", "", "\ufffd"]
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).collect() == []
    packed_df = tokenizer.encode(documents(spark, [(1, ""), (2, "a")]), packed=True)
    assert tokenizer.decode(packed_df).collect() == [
        (1, b"", ""),
        (2, b"\x40\0\0\0", "a"),
    ]


def test_sample_digests_match_reference(spark, sample_dir):
    reference = Tokenizer.from_file(model_path("word_bpe_49k.json"))
    actual = collect_by_id(queries.bpe_round_trip(spark, sample_dir))
    for doc in queries.read_table(spark, sample_dir, "documents").collect():
        ids = reference.encode(doc.text, add_special_tokens=False).ids
        assert tuple(actual[doc.doc_id])[1:] == (
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(
                reference.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
