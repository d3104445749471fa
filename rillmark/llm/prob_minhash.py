"""Weighted word shingles, ProbMinHash signatures and exact probability Jaccard similarity.

See Ertl, "ProbMinHash", IEEE TKDE 2022, and Moulton and Jiang, "Maximally Consistent Sampling and the
Jaccard Index of Probability Distributions", ICDM 2018. Each shingle is weighted by its frequency in the
text. If no shingle repeats, the similarity reduces to the ordinary Jaccard index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rillmark.llm import batches

# The increment and multipliers of the SplitMix64 generator.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_ARRIVALS_PER_ROUND = 1 << 17
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Shingles:
    """Distinct shingle hashes for a batch of texts, sorted in ascending order within each text."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Build shingles of ``width`` lowercase words. A shorter text, even an empty one, yields a single shingle."""
        words = batches.split_words(texts)
        encoded = words.flatten().dictionary_encode()
        vocabulary = pc.utf8_lower(encoded.dictionary).cast(pa.binary()).to_pylist()
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            encoded.indices.to_numpy()
        ]

        # Zero-pad each text so that windows don't cross into the next one.
        word_counts = batches.list_lengths(words)
        padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), width), 0)
        window_hashes = combine_hashes(
            np.lib.stride_tricks.sliding_window_view(padded, width)
        )
        spans = zip(
            batches.lengths_to_offsets(word_counts + width),
            np.maximum(word_counts - width + 1, 1),
        )
        hashes, weights = zip(
            *(
                np.unique(window_hashes[start : start + n], return_counts=True)
                for start, n in spans
            )
        )
        offsets = batches.lengths_to_offsets(
            [len(text_hashes) for text_hashes in hashes]
        )
        return cls(
            np.concatenate(hashes), np.concatenate(weights).astype(float), offsets
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def signatures(self, size: int) -> np.ndarray:
        """Compute each text's signature: the earliest-arriving shingle in each of ``size`` registers.

        Each shingle seeds a Poisson process whose rate is its weight, and each arrival is assigned a
        random register. Sampling stops for a shingle once its arrival time exceeds those in all of its
        text's registers, which for a long text happens right after its first arrival. The probability
        that two texts match in a register equals their similarity.
        """
        min_arrivals = np.full(len(self) * size, np.inf)
        signature_hashes = np.zeros(len(self) * size, np.uint64)
        hashes = self.hashes
        weights = self.weights
        text_ids = self.owners
        elapsed, num_draws = np.zeros(len(hashes)), 0
        while len(hashes):
            # Sample more arrivals per shingle in each round as fewer shingles remain active.
            stride = max(1, min(_ARRIVALS_PER_ROUND // len(hashes), num_draws))
            random_bits = _mix(
                hashes[:, None]
                + np.arange(num_draws + 1, num_draws + stride + 1, dtype=np.uint64)
                * _SPLITMIX_INCREMENT
            )
            interarrival_times = -np.log(
                ((random_bits >> np.uint64(20)) + 0.5) / 2.0**44
            )
            interarrival_times[:, 0] += elapsed
            cum_times = np.cumsum(interarrival_times, axis=1)
            arrivals = cum_times / weights[:, None]
            registers = text_ids[:, None] * size + (
                (random_bits & np.uint64(0xFFFFF)).astype(np.int64) * size >> 20
            )

            np.minimum.at(min_arrivals, registers.ravel(), arrivals.ravel())
            shingle_idx, draw_idx = np.nonzero(min_arrivals[registers] == arrivals)
            signature_hashes[registers[shingle_idx, draw_idx]] = hashes[shingle_idx]

            active = (
                arrivals[:, -1] < min_arrivals.reshape(-1, size).max(axis=1)[text_ids]
            )
            hashes = hashes[active]
            weights = weights[active]
            text_ids = text_ids[active]
            elapsed = cum_times[active, -1]
            num_draws += stride
        return signature_hashes.reshape(-1, size)

    def similarity(self, left_id: int, right_id: int) -> float:
        """Compute the exact probability Jaccard similarity of two texts.

        This is the sum, over shared shingles i, of 1 / sum over all j of max(x[j] / x[i], y[j] / y[i]).
        After sorting by x / y, the maximum is the first term on one side of i and the second on the
        other, so two cumulative sums give all the denominators.
        """
        left, right = (
            slice(self.offsets[text_id], self.offsets[text_id + 1])
            for text_id in (left_id, right_id)
        )
        _, left_idx, right_idx = np.intersect1d(
            self.hashes[left], self.hashes[right], True, return_indices=True
        )
        x = self.weights[left][left_idx]
        y = self.weights[right][right_idx]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_suffix_sums = self.weights[left].sum() - np.cumsum(x)
        y_prefix_sums = self.weights[right].sum() - y.sum() + np.cumsum(y)
        return float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y)))

    def shared_mass(self) -> np.ndarray:
        """Return a matrix whose entry [a, b], for a != b, is the fraction of a's weight on shingles shared with b."""
        text_ids = self.owners
        _, col_idx, doc_freqs = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[col_idx] > 1
        col_idx = (np.cumsum(doc_freqs > 1) - 1)[col_idx]
        shared_weights = np.zeros((len(self), len(self)), np.float32)
        block_size = max(1, _MAX_MATRIX_CELLS // len(self))
        num_cols = np.count_nonzero(doc_freqs > 1)
        for block_start in range(0, num_cols, block_size):
            in_block = (
                is_shared
                & (col_idx >= block_start)
                & (col_idx < block_start + block_size)
            )
            weights = np.zeros(
                (len(self), min(block_size, num_cols - block_start)), np.float32
            )
            weights[text_ids[in_block], col_idx[in_block] - block_start] = self.weights[
                in_block
            ]
            shared_weights += weights @ np.sign(weights).T
        return (
            shared_weights
            / np.bincount(text_ids, self.weights).astype(np.float32)[:, None]
        )


def combine_hashes(hashes: np.ndarray, seeds: np.ndarray | int = 0) -> np.ndarray:
    """Combine each sequence of hashes along the last axis into a single hash."""
    combined = np.zeros(hashes.shape[:-1], np.uint64) + np.asarray(seeds, np.uint64)
    for position in range(hashes.shape[-1]):
        combined = _mix(combined + hashes[..., position] + _SPLITMIX_INCREMENT)
    return combined


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))
