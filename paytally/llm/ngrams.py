"""Dictionary-encode a block of texts as one token sequence and extract its distinct n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from paytally.llm.key_totals import Totals
from paytally.llm.words import WordHashes, mix64, sort_hashes

# Code and hash of the end-of-text token. It also serves as the context of a text's first word.
END = 0

# Sentinel hash for an n-gram that would extend past the start of its text. It is never counted.
_TOO_LONG = 2


class NgramTable(NamedTuple):
    """A block's n-grams of one length that the model retains. Unigrams are always included."""

    keys: np.ndarray
    totals: Totals

    words: np.ndarray
    """Code of each n-gram's last word."""

    contexts: np.ndarray
    """Index of each n-gram's context (all but its last word) in the (n-1)-gram table."""

    suffixes: np.ndarray
    """Index of each n-gram's suffix (all but its first word) in the (n-1)-gram table."""

    is_state: np.ndarray
    """Whether the model has seen the n-gram followed by a token."""


class TokenSequence(NamedTuple):
    vocabulary: np.ndarray
    """Sorted hashes of all distinct words, starting with the hash of `END`."""

    codes: np.ndarray
    """Each text's words as vocabulary indices, followed by `END`."""

    @classmethod
    def of(cls, parts: Sequence[WordHashes]) -> TokenSequence:
        terminated = [np.insert(part.hashes, part.offsets[1:], END) for part in parts]
        hashes = np.concatenate(terminated)
        order, is_first = sort_hashes(hashes)
        codes = np.empty(len(order), np.int32)
        codes[order] = np.cumsum(is_first, dtype=np.int32) - 1
        return cls(hashes[order[is_first]], codes)

    def pack(self) -> tuple[bytes, bytes]:
        """Compress the sequence. Frequent words get small codes, whose high bytes are all zero."""
        by_freq = np.argsort(-np.bincount(self.codes))
        planes = (
            np.argsort(by_freq)
            .astype("<u4")[self.codes]
            .view(np.uint8)
            .reshape(-1, 4)
            .T
        )
        codes = pa.compress(planes.tobytes(), "zstd", asbytes=True)
        return self.vocabulary[by_freq].tobytes(), codes

    @classmethod
    def unpack(cls, vocabulary: bytes, codes: bytes, n_tokens: int) -> TokenSequence:
        planes = np.frombuffer(
            pa.decompress(codes, 4 * n_tokens, "zstd"), np.uint8
        ).reshape(4, -1)
        hashes, inverse = np.unique(
            np.frombuffer(vocabulary, np.uint64), return_inverse=True
        )
        return cls(
            hashes, inverse.astype(np.int32)[planes.T.copy().view("<u4").ravel()]
        )

    def lengths(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(np.flatnonzero(self.codes == END), prepend=-1)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token `values` for each text."""
        lengths = self.lengths()
        return np.add.reduceat(values, np.cumsum(lengths) - lengths)

    def count(
        self, length: int, is_training: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted hashes of all n-grams of `length` and their counts in training texts."""
        train_mask = np.repeat(is_training, self.lengths())
        if length == 1:
            return self.vocabulary, np.bincount(
                self.codes[train_mask], minlength=len(self.vocabulary)
            )
        *_, tagged_hashes = self._hashes(length)
        tagged_hashes |= train_mask & (tagged_hashes != _TOO_LONG)
        tagged_hashes.sort()
        starts = np.flatnonzero(
            np.append(True, tagged_hashes[1:] ^ tagged_hashes[:-1] > 1)
        )
        counts = np.add.reduceat(
            tagged_hashes.astype(np.uint8) & 1, starts, dtype=np.int32
        )
        return tagged_hashes[starts] & ~np.uint64(1), counts

    def grams(self, totals: Sequence[Totals]) -> list[NgramTable]:
        """Build a table per n-gram length from corpus-wide `totals` for the hashes from `count`."""
        vocab_size = len(self.vocabulary)
        root = np.zeros(vocab_size, np.int32)
        is_known = totals[0].counts > 0
        tables = [
            NgramTable(
                self.vocabulary, totals[0], np.arange(vocab_size), root, root, is_known
            )
        ]
        # Index of the n-gram ending at each token, or -1 if the model has pruned it.
        ngram_ids = self.codes
        for hashes, (counts, owned) in zip(self._hashes(len(totals)), totals[1:]):
            order, is_first = sort_hashes(hashes)
            retained = np.flatnonzero(counts)
            ends = order[is_first][retained]
            contexts, suffixes = ngram_ids[ends - 1], ngram_ids[ends]
            # A retained n-gram can only be missing its context or suffix after a hash collision.
            is_valid = np.append(tables[-1].is_state, False)[contexts] & (suffixes >= 0)
            retained, ends, contexts, suffixes = (
                arr[is_valid] for arr in (retained, ends, contexts, suffixes)
            )
            words = self.codes[ends]
            ngram_totals = Totals(counts[retained], owned[retained])
            tables.append(
                NgramTable(
                    hashes[ends], ngram_totals, words, contexts, suffixes, words != END
                )
            )
            if len(tables) < len(totals):
                indices = np.full(len(counts), -1, np.int32)
                ngram_ids = np.empty_like(ngram_ids)
                indices[retained] = np.arange(len(retained))
                ngram_ids[order] = indices[np.cumsum(is_first, dtype=np.int32) - 1]
        return tables

    def _hashes(self, order: int) -> Iterator[np.ndarray]:
        """Yield even hashes of the n-grams ending at each token, for lengths 2 through `order`."""
        word_hashes = hashes = self.vocabulary[self.codes]
        for length in range(2, order + 1):
            # The sequence ends with `END`, so rolling also places `END` before the first token.
            hashes = mix64(np.roll(hashes, 1))
            hashes += word_hashes
            hashes &= ~np.uint64(1)
            if length > 2:
                hashes[np.roll(self.codes == END, 1)] = _TOO_LONG
            yield hashes
