"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index for each row of grid coordinates. Consecutive indices map to adjacent cells.

    Coordinates must be less than 2 ** bits, and `bits` times the number of dimensions must not exceed 63.
    """
    axes = list(cells.T.astype(np.int64))
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in range(len(axes)):
            is_bit_set = (axes[axis] >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axes[axis]) & low_mask)
            axes[axis] = axes[axis] ^ swap_mask
            axes[0] = axes[0] ^ np.where(is_bit_set, low_mask, swap_mask)

    gray_code = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for coordinate in axes:
            gray_code = (gray_code << 1) | ((coordinate >> level) & 1)
    for shift in (1, 2, 4, 8, 16, 32):
        gray_code ^= gray_code >> shift
    return gray_code
