"""Byte-pair encoding and decoding of a corpus, matching the output of the tokenizers library."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paytally.llm.corpus import texts
from paytally.llm.merge_rounds import MergeTable
from paytally.llm.pretokenizer import BYTE_OF_LETTER, Pretokenizer
from paytally.llm.words import split_batches

# Keep batches small: words, symbols and tokens use about 40x the memory of the source text.
ENCODED_BYTES = 1 << 20


class BpeTokenizer:
    """A byte-level BPE tokenizer loaded from tokenizer.json, with an optional end-of-word suffix.

    No special tokens are added, and the file's truncation and padding settings are ignored. Only
    the driver needs the file: the lookup tables (a few megabytes) are serialized with the tasks.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, unsupported)):
            raise ValueError(f"not a plain BPE model: {path}")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"unsupported decoder: {decoder}")
        vocabulary = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        alphabet = sorted(BYTE_OF_LETTER, key=BYTE_OF_LETTER.get)
        word_suffix = model.get("end_of_word_suffix") or ""

        self._pretokenizer = Pretokenizer(config)
        self._merges = MergeTable(np.array(merges, np.int32))
        self._inner_symbols = np.array([vocabulary[char] for char in alphabet])
        self._final_symbols = np.array(
            [vocabulary[char + word_suffix] for char in alphabet]
        )
        self._separator = b"" if decoder else b" "
        id_to_token = {
            token_id: token
            for token, token_id in (vocabulary | self._pretokenizer.added).items()
        }
        to_bytes = _token_bytes if decoder else str.encode
        self._ids = pa.array(list(id_to_token), pa.int32())
        self._spellings = pa.array([to_bytes(token) for token in id_to_token.values()])

    def encode(
        self, docs: DataFrame, packed: bool = False, decoded: bool = False
    ) -> DataFrame:
        """Tokenize each row's full text, returning `doc_id` and the token `ids`.

        `ids` is an array or, if `packed`, a binary value of little-endian unsigned 32-bit integers.
        It is empty for null or empty text. With `decoded`, the same pass adds the `text` column
        that `decode` would produce.
        """

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, most=ENCODED_BYTES):
                ids = self._encode(batch["text"].to_pylist())
                columns = {
                    "doc_id": batch["doc_id"],
                    "ids": _pack(ids) if packed else ids,
                }
                yield pa.record_batch(
                    columns | ({"text": self._decode(ids)} if decoded else {})
                )

        ddl = (
            f"doc_id long, ids {'binary' if packed else 'array<int>'}"
            + ", text string" * decoded
        )
        return texts(docs).mapInArrow(encode_batches, ddl)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode each row's `ids` (array or packed), returning `doc_id`, `ids` and `text`.

        Special tokens are kept. Null and unknown ids are skipped, and a null list is treated as
        empty. If the model has no decoder, tokens are joined with spaces.
        """
        packed = dict(encoded.dtypes)["ids"] == "binary"

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, by="ids"):
                ids = _unpack(batch["ids"]) if packed else batch["ids"]
                yield batch.append_column("text", self._decode(ids))

        ids_type, empty_literal = (
            ("binary", "x''") if packed else ("array<int>", "array()")
        )
        return encoded.selectExpr(
            "bigint(doc_id) AS doc_id",
            f"cast(nvl(ids, {empty_literal}) AS {ids_type}) AS ids",
        ).mapInArrow(decode_batches, f"doc_id long, ids {ids_type}, text string")

    def _encode(self, batch: Sequence[str]) -> pa.ListArray:
        """Encode a batch, merging each distinct word once. Added tokens use null placeholders."""
        words: list[str | None] = []
        added_ids, word_offsets = [], [0]
        for text in batch:
            for part in self._pretokenizer.split(text):
                if isinstance(part, int):
                    words.append(None)
                    added_ids.append([part])
                else:
                    words += part
            word_offsets.append(len(words))
        dict_encoded = pa.array(words, pa.string()).dictionary_encode()
        indices = dict_encoded.indices.fill_null(-1).to_numpy().copy()
        indices[indices < 0] = len(dict_encoded.dictionary) + np.arange(len(added_ids))
        merged = self._merge_words(dict_encoded.dictionary)
        tokens = pa.concat_arrays([merged, pa.array(added_ids, merged.type)]).take(
            indices
        )
        return pa.ListArray.from_arrays(
            tokens.offsets.take(word_offsets), tokens.values
        )

    def _merge_words(self, words: pa.StringArray) -> pa.ListArray:
        sizes = pc.binary_length(words).to_numpy()
        word_bytes = np.frombuffer(words.buffers()[2] or b"", np.uint8, sizes.sum())
        symbols = self._inner_symbols[word_bytes]
        last_indices = np.cumsum(sizes) - 1
        symbols[last_indices] = self._final_symbols[word_bytes[last_indices]]
        return _to_list_array(*self._merges.merge(symbols, sizes))

    def _decode(self, ids: pa.ListArray) -> pa.StringArray:
        vocab_indices = pc.index_in(ids.flatten(), self._ids)
        rows = pc.list_parent_indices(ids).filter(vocab_indices.is_valid()).to_numpy()
        tokens = _to_list_array(
            self._spellings.take(vocab_indices.drop_null()),
            np.bincount(rows, minlength=len(ids)),
        )
        joined = pc.binary_join(tokens, self._separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def _token_bytes(token: str) -> bytes:
    if all(char in BYTE_OF_LETTER for char in token):
        return bytes(map(BYTE_OF_LETTER.get, token))
    return token.encode()


def _to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)), values)


def _pack(ids: pa.ListArray) -> pa.BinaryArray:
    values = ids.values.to_numpy().astype("<u4")
    return pa.array(
        [values[a:b].tobytes() for a, b in pairwise(ids.offsets.to_pylist())]
    )


def _unpack(packed: pa.BinaryArray) -> pa.ListArray:
    return pa.array(
        [np.frombuffer(row, "<i4") for row in packed.to_pylist()], pa.list_(pa.int32())
    )
