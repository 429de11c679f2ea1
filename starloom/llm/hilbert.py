"""Positions of points on a Hilbert curve, for any number of dimensions."""

from __future__ import annotations

import numpy as np


def hilbert_keys(points: np.ndarray, bits: int) -> list[bytes]:
    """Each point's place on the curve through a grid of 2**bits cells a side, as bytes in curve order.

    ``points`` has one row per point, with integers from 0 to 2**bits - 1.  Following
    Skilling (2004), the coordinates are turned and mirrored from the coarsest cell
    to the finest, which leaves the bits of the place spread over the dimensions.
    """
    axes = np.ascontiguousarray(points.T.astype(np.uint32))
    for level in range(bits - 1, 0, -1):
        bit, below = np.uint32(1 << level), np.uint32((1 << level) - 1)
        for axis in axes:
            mirrored = (axis & bit) != 0
            swap = np.where(mirrored, 0, (axes[0] ^ axis) & below).astype(np.uint32)
            axes[0] ^= np.where(mirrored, below, swap)
            axis ^= swap
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    flip = np.zeros(axes.shape[1], np.uint32)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] & np.uint32(1 << level), np.uint32((1 << level) - 1), np.uint32(0))
    axes ^= flip
    planes = [(axes >> np.uint32(level)) & np.uint32(1) for level in range(bits - 1, -1, -1)]
    packed = np.packbits(np.concatenate(planes).astype(np.uint8), axis=0).T
    return [row.tobytes() for row in np.ascontiguousarray(packed)]
