"""Bitmap sketches that prune most dissimilar set pairs with no false negatives, using a few bits per shingle.

Each shingle flips one bit in its set's sketch. Shared shingles cancel out, so the Hamming distance between two
sketches is a lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap Filter",
2017). A sketch's width in 64-bit words is a power of two, and XOR-folding it gives a narrower sketch of the same set.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import to_list_array, lengths_to_offsets

# Minimum sketch bits per shingle of allowed difference between two similar sets of a given size. Each set is compared
# with a thousand others in a tile, so false positives must be very rare even for pages that mostly share a template.
_BITS_PER_DIFFERENCE = 12
_WORDS_PER_CHUNK = 2**18


def sketch_sets(
    shingles: np.ndarray, sizes: np.ndarray, threshold_pct: int
) -> pa.Array:
    """Build a sketch, as a list of 64-bit words, for each set in the flat ``shingles`` array."""
    min_bits = _BITS_PER_DIFFERENCE * max_symmetric_difference(2 * sizes, threshold_pct)
    widths = 2 ** np.ceil(np.log2(np.maximum(min_bits / 64, 1))).astype(np.int64)
    bit_offsets = 64 * lengths_to_offsets(widths)
    bit_indices = np.repeat(bit_offsets[:-1], sizes) + (
        shingles & np.repeat(64 * widths - 1, sizes)
    )
    return to_list_array(
        np.packbits(np.bincount(bit_indices, minlength=bit_offsets[-1]) & 1).view(
            np.int64
        ),
        widths,
    )


def max_symmetric_difference(total_sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return the largest symmetric difference that meets the Jaccard threshold, given the sum of both set sizes."""
    return total_sizes * (100 - threshold_pct) // (100 + threshold_pct)


def difference_lower_bounds(
    sketches: np.ndarray, widths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a lower bound on each pair's symmetric difference size. ``sketches`` is a flat array of 64-bit words."""
    min_widths = np.minimum(widths[left], widths[right])
    lower_bounds = np.zeros(len(left), np.int64)
    for width in np.unique(min_widths).tolist():
        can_fold = widths >= width
        blocks = sketches.view(np.uint64)[np.repeat(can_fold, widths)].reshape(
            -1, width
        )
        folded = np.bitwise_xor.reduceat(
            blocks, lengths_to_offsets(widths[can_fold] // width)[:-1]
        )
        rows = np.cumsum(can_fold) - 1
        pairs = np.flatnonzero(min_widths == width)
        chunk_size = max(1, _WORDS_PER_CHUNK // width)
        for start in range(0, len(pairs), chunk_size):
            chunk = pairs[start : start + chunk_size]
            lower_bounds[chunk] = np.bitwise_count(
                folded[rows[left[chunk]]] ^ folded[rows[right[chunk]]]
            ).sum(axis=1)
    return lower_bounds
