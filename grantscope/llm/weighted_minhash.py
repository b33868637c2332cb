"""Weighted Jaccard similarity and weighted MinHash via improved consistent weighted sampling (Ioffe, 2010)."""

import numpy as np

from grantscope.llm.batches import GOLDEN_GAMMA, mix64

_FEATURE_BATCH_SIZE = 256


def weighted_jaccard(
    keys: np.ndarray,
    weights: np.ndarray,
    other_keys: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Return the weighted Jaccard similarity, ``sum(min) / sum(max)``, of two non-empty vectors with sorted keys."""
    positions = np.searchsorted(other_keys[:-1], keys)
    is_shared = other_keys[positions] == keys
    intersection = np.minimum(
        weights[is_shared], other_weights[positions[is_shared]]
    ).sum(dtype=float)
    return intersection / (
        weights.sum(dtype=float) + other_weights.sum(dtype=float) - intersection
    )


def compute_signature(
    keys: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return ``n_samples`` hashes. Two vectors collide on each with probability equal to their weighted Jaccard."""
    columns = np.arange(n_samples)
    seeds = (columns.astype(np.uint64) + np.uint64(1)) * GOLDEN_GAMMA
    min_values = np.full(n_samples, np.inf, np.float32)
    signature = np.zeros(n_samples, np.uint64)
    for start in range(0, len(keys), _FEATURE_BATCH_SIZE):
        batch = slice(start, start + _FEATURE_BATCH_SIZE)
        rate, scale, phase = _draw_variates(mix64(keys[batch, None] + seeds))
        steps = np.floor(np.log(weights[batch, None], dtype=np.float32) / rate + phase)
        values = np.log(scale) - rate * (steps - phase + 1)
        rows = values.argmin(axis=0)
        is_lower = values[rows, columns] < min_values
        min_values[is_lower] = values[rows, columns][is_lower]
        signature[is_lower] = (
            keys[batch][rows]
            + steps[rows, columns].astype(np.int64).view(np.uint64) * GOLDEN_GAMMA
        )[is_lower]
    return signature


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per signature and band. Keys match when the band index and all its samples match."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for sample in np.hsplit(signatures, signatures.shape[1] // n_bands):
        keys = mix64(keys * GOLDEN_GAMMA + sample)
    return keys


def _draw_variates(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Derive two Gamma(2, 1) variates and one uniform variate per hash, so draws are consistent across vectors."""
    hash_parts = hashes.view(np.uint16).reshape(*hashes.shape, 4)
    a, b, c, d = (
        (hash_parts[..., i] + np.float32(0.5)) * np.float32(2**-16) for i in range(4)
    )
    phase = (hashes * GOLDEN_GAMMA >> np.uint64(40)).astype(np.int32).astype(
        np.float32
    ) * np.float32(2**-24)
    return -np.log(a * b), -np.log(c * d), phase
