"""Bit-sliced Hamming distance: compare one fingerprint against a block of 64 others per machine word.

Fingerprints are transposed into bit planes: word ``b`` of plane ``p`` holds bit ``p`` of fingerprints
``64 b`` to ``64 b + 63``. Their 64 distances to a query are binary counters stored in the same layout.
"""

import numpy as np

LANES = 64
_ALL_LANES_MASK = np.uint64(2**LANES - 1)
_PLANES_BETWEEN_CHECKS = 8
_COMPARISON_BATCH_SIZE = 1 << 14


def find_component_roots(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component.

    Edges connect fingerprints within Hamming distance ``radius``. Fingerprint ``i`` is compared with the blocks
    covering indices ``i + 1`` up to ``bucket_ends[i]``, exclusive. Components are merged as edges are found,
    so the full list of pairs in a dense bucket is never materialized.
    """
    planes = to_bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    first_block = (indices + 1) // LANES
    n_blocks = np.where(
        bucket_ends > indices + 1, (bucket_ends - 1) // LANES - first_block + 1, 0
    )
    end_offsets = np.cumsum(n_blocks)
    labels = indices.copy()
    for batch_start in range(0, end_offsets[-1], _COMPARISON_BATCH_SIZE):
        comparisons = np.arange(
            batch_start, min(batch_start + _COMPARISON_BATCH_SIZE, end_offsets[-1])
        )
        queries = np.searchsorted(end_offsets, comparisons, side="right")
        blocks = (
            first_block[queries]
            + comparisons
            - (end_offsets[queries] - n_blocks[queries])
        )
        matches, lanes = find_lanes_within_radius(
            planes, fingerprints[queries], blocks, radius
        )
        neighbours = blocks[matches] * LANES + lanes
        in_bounds = neighbours < len(fingerprints)
        labels = _merge_components(
            labels, queries[matches][in_bounds], neighbours[in_bounds]
        )
    return labels


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose unsigned fingerprints into 64 bit planes, zero-padding the last block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.ascontiguousarray(
        np.packbits(unpack_bits(padded).T, axis=1, bitorder="little")
    ).view("<u8")


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)


def find_lanes_within_radius(
    planes: np.ndarray, queries: np.ndarray, blocks: np.ndarray, radius: int
) -> tuple[np.ndarray, ...]:
    """Compare each query with its block and return the comparison and lane indices within distance ``radius``.

    Counters are biased to overflow when the distance exceeds the radius. A carry-save adder processes two planes
    at a time, and a comparison is pruned once all its lanes have overflowed.
    """
    counter_width = max(radius.bit_length(), 1)
    bias = (1 << counter_width) - 1 - radius
    counter_bits = [
        np.full(len(queries), _ALL_LANES_MASK * (bias >> i & 1))
        for i in range(counter_width)
    ]
    overflow, active_indices = np.zeros(len(queries), np.uint64), np.arange(
        len(queries)
    )
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ -(queries >> bit & 1) for bit in (plane, plane + 1)
        )
        partial_sum = diff_a ^ diff_b
        counter_bits[0], carry = (
            counter_bits[0] ^ partial_sum,
            diff_a & diff_b | counter_bits[0] & partial_sum,
        )
        for i in range(1, counter_width):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        overflow |= carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            is_active = overflow != _ALL_LANES_MASK
            active_indices, queries, blocks, overflow, *counter_bits = (
                values[is_active]
                for values in (active_indices, queries, blocks, overflow, *counter_bits)
            )
            if not len(active_indices):
                break
    matches, lanes = np.nonzero(unpack_bits(~overflow))
    return active_indices[matches], lanes


def _merge_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components at both ends of each edge. Each component is labelled by its smallest member."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels
