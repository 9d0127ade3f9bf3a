"""Vectorized XXH64 for many short spans of one buffer, avoiding a Python call per span."""

import numpy as np
import xxhash

# The five primes of the XXH64 specification.
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)

# XXH64 processes inputs of at least this length in stripes; those fall back to the xxhash library.
_STRIPE_BYTES = 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)


def _hash_short_spans(
    buffer: bytes, starts: np.ndarray, size: int, seed: int
) -> np.ndarray:
    """Hash spans that all have the same ``size``, which must be less than ``_STRIPE_BYTES``."""

    def read_lane(offset: int, width: int) -> np.ndarray:
        strided_view = np.ndarray(
            len(buffer) - width + 1, f"<u{width}", buffer, strides=1
        )
        return strided_view[offset:][starts].astype(np.uint64, copy=False)

    state = np.full(len(starts), seed + size, np.uint64) + _P5
    for offset in range(0, size - 7, 8):
        state = (
            _rotate_left(state ^ _rotate_left(read_lane(offset, 8) * _P2, 31) * _P1, 27)
            * _P1
            + _P4
        )
    if size & 4:
        state = _rotate_left(state ^ read_lane(size & ~7, 4) * _P1, 23) * _P2 + _P3
    for offset in range(size & ~3, size):
        state = _rotate_left(state ^ read_lane(offset, 1) * _P5, 11) * _P1
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def xxh64_spans(
    buffer: bytes, starts: np.ndarray, stops: np.ndarray, seed: int
) -> np.ndarray:
    """Return the unsigned XXH64 hash of each ``buffer[start:stop]``."""
    sizes = np.minimum(stops - starts, _STRIPE_BYTES).astype(np.uint8)
    split_points = np.bincount(sizes, minlength=_STRIPE_BYTES + 1).cumsum()[:-1]
    *short_indices_by_size, long_indices = np.split(
        np.argsort(sizes, kind="stable"), split_points
    )

    hashes = np.empty(len(starts), "<u8")
    for size, indices in enumerate(short_indices_by_size):
        if len(indices):
            hashes[indices] = _hash_short_spans(buffer, starts[indices], size, seed)
    spans = zip(starts[long_indices].tolist(), stops[long_indices].tolist())
    hashes[long_indices] = [
        xxhash.xxh64_intdigest(buffer[start:stop], seed) for start, stop in spans
    ]
    return hashes
