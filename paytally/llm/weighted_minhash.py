"""Improved consistent weighted sampling (Ioffe, ICDM 2010), and exact weighted Jaccard."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from paytally.llm.tf_idf import Vector
from paytally.llm.words import find_sorted, mix64

# Shingles per chunk, sized so that the working arrays stay in the CPU cache.
_CHUNK_SIZE = 256
_NUM_DRAWS = 5


class WeightedSampler:
    """A MinHash sampler whose collision probability equals the weighted Jaccard similarity."""

    def __init__(self, num_samples: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self._salts = rng.integers(0, 2**64, (_NUM_DRAWS, 1), np.uint64)
        self._multipliers = (
            rng.integers(-(2**31), 2**31, (_NUM_DRAWS, num_samples, 1), np.int32) | 1
        )

    def sample(self, vector: Vector) -> np.ndarray:
        """Return one 64-bit hash per sample, combining its shingle and quantized log weight."""
        seeds = (
            mix64(vector.shingles.view(np.uint64) ^ self._salts).astype(np.int32) | 1
        )
        log_weights = np.log(vector.weights, dtype=np.float32)
        sample_indices = np.arange(self._multipliers.shape[1])
        min_log_a = np.full(len(sample_indices), np.inf, np.float32)
        signature = np.zeros(len(sample_indices), np.int64)
        for start in range(0, len(log_weights), _CHUNK_SIZE):
            chunk = slice(start, start + _CHUNK_SIZE)
            log_a, steps = self._draw(seeds[:, chunk], log_weights[chunk])
            min_indices = log_a.argmin(axis=1)
            is_new_min = log_a[sample_indices, min_indices] < min_log_a
            min_log_a[is_new_min] = log_a[sample_indices, min_indices][is_new_min]
            hashes = vector.shingles[start + min_indices] ^ steps[
                sample_indices, min_indices
            ].astype(np.int64)
            signature[is_new_min] = hashes[is_new_min]
        return signature

    def _draw(
        self, seeds: np.ndarray, log_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute Ioffe's ln a and t per sample and shingle; r, c ~ Gamma(2, 1), beta ~ U(0, 1)."""
        uniform = (self._multipliers * seeds[:, None, :]).astype(np.float32)
        np.abs(uniform, out=uniform)
        uniform *= np.float32(2.0**-31 * (1 - 2.0**-24))
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        steps = np.floor(log_weights / r + beta)
        return np.log(c) - r * (steps - beta + 1), steps


def compute_band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band of consecutive samples."""
    positional_hashes = mix64(
        mix64(signature.view(np.uint64)) + np.arange(len(signature), dtype=np.uint64)
    )
    return positional_hashes.reshape(num_bands, -1).sum(axis=1).view(np.int64)


def weighted_jaccard(
    queries: Sequence[Vector], candidates: Sequence[Vector]
) -> Iterator[np.ndarray]:
    """Yield each query's similarity to all `candidates`: sum(min weights) / sum(max weights)."""
    terms = np.sort(np.concatenate([query.shingles for query in queries]))
    terms = terms[np.append(True, terms[1:] != terms[:-1])]
    candidate_indices = np.repeat(
        np.arange(len(candidates)), [len(vector.shingles) for vector in candidates]
    )
    weights = np.concatenate([vector.weights for vector in candidates]).astype(
        np.float64
    )
    candidate_totals = np.bincount(candidate_indices, weights)
    found, term_indices = find_sorted(
        terms, np.concatenate([vector.shingles for vector in candidates])
    )
    candidate_indices = candidate_indices[found]
    weights = weights[found]
    dense_query = np.zeros(len(terms))
    for query in queries:
        query_term_indices = np.searchsorted(terms, query.shingles)
        dense_query[query_term_indices] = query.weights
        intersection = np.bincount(
            candidate_indices,
            np.minimum(dense_query[term_indices], weights),
            len(candidates),
        )
        yield intersection / (
            candidate_totals + dense_query[query_term_indices].sum() - intersection
        )
        dense_query[query_term_indices] = 0
