"""Hashes of all words of a text at once, with numpy."""

from __future__ import annotations

import re

import numpy as np

_CHUNK = 1 << 20
_BLANK = re.compile(rb"[\x20\x09-\x0D]")
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]  # of both, as far as a chunk has needed them


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers spread over their whole range."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word of ``data``, words being parted by ASCII white space.

    A word's hash is a polynomial in its bytes, taken from running sums over
    the text, so no word is handled on its own.
    """
    at, parts = 0, []
    while len(data) - at > _CHUNK and (blank := _BLANK.search(data, at + _CHUNK)):
        parts.append(_hashes(data[at:blank.start()]))
        at = blank.start()
    return np.concatenate((*parts, _hashes(data[at:])))


def _hashes(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, dtype=np.uint8)
    powers = _powers
    if len(codes) >= len(powers[0]):
        size = min(2 * len(codes), max(len(codes), _CHUNK)) + 1
        powers = [np.cumprod(np.concatenate(([np.uint64(1)], np.full(size - 1, factor))), dtype=np.uint64) for factor in (_BASE, _INVERSE)]
        if size <= _CHUNK + 1:  # those of a single word of over a megabyte aren't kept
            _powers[:] = powers
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[codes], [True])).astype(np.int8)))
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes + np.uint64(1)) * powers[0][:len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers[1][starts])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive words, in order."""
    count = max(0, len(words) - width + 1)
    total = np.zeros(count, dtype=np.uint64)
    for at in range(width):
        total = total * _BASE + words[at:at + count]
    return mixed(total)


def packed(values: np.ndarray) -> bytes:
    """Numbers as planes of bytes; the many zeros of the high planes compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view("<u8").ravel()
