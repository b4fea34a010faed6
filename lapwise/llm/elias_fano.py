"""Elias-Fano encoding of a non-decreasing integer sequence, with select queries.

``n`` values up to ``u`` take about ``2 + log2(u / n)`` bits each. The low bits of every value are
packed contiguously. The high bits of value ``i`` are stored by setting bit ``high + i`` of a second
bit vector, so finding the ``i``-th set bit recovers them (Vigna, "Quasi-succinct indices", 2013).
"""

import struct

import numpy as np

SAMPLE_EVERY = 256
_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing sequence of non-negative integers.

    The layout is the count, the number of low bits, the position of every 256th set bit as a 32-bit
    integer, the low bits and the high bits, all little-endian.
    """
    values = np.asarray(values, np.int64)
    if not len(values) or (np.diff(values, prepend=0) < 0).any():
        raise ValueError(
            "There must be at least one value, and values must not fall below 0"
        )
    low_width = max(int(values[-1] // len(values)).bit_length() - 1, 0)
    set_positions = (values >> low_width) + np.arange(len(values))
    high_bits = np.zeros(set_positions[-1] + 1, bool)
    high_bits[set_positions] = True
    low_bits = values[:, None] >> np.arange(low_width) & 1
    parts = [
        set_positions[::SAMPLE_EVERY].astype("<u4"),
        np.packbits(low_bits.astype(bool), bitorder="little"),
        np.packbits(high_bits, bitorder="little"),
    ]
    return struct.pack(_HEADER_FORMAT, len(values), low_width) + b"".join(
        part.tobytes() for part in parts
    )


class EliasFano:
    """Zero-copy view of an Elias-Fano encoded sequence."""

    def __init__(self, packed: bytes):
        self.count, self._width = struct.unpack_from(_HEADER_FORMAT, packed)
        body = np.frombuffer(packed, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        low_start = 4 * -(-self.count // SAMPLE_EVERY)
        high_start = low_start + -(-self.count * self._width // 8)
        self._samples = body[:low_start].view("<u4")
        self._low = body[low_start:high_start]
        self._high = body[high_start:]

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indices ``[start, stop)``, from the nearest preceding sample."""
        if not 0 <= start < stop <= self.count:
            raise IndexError(f"No values {start} to {stop} among {self.count}")
        start_sample = start // SAMPLE_EVERY
        end_sample = -(-stop // SAMPLE_EVERY)
        first_bit = int(self._samples[start_sample])
        end_bit = (
            int(self._samples[end_sample])
            if end_sample < len(self._samples)
            else 8 * len(self._high)
        )
        set_positions = first_bit + np.flatnonzero(
            _unpack_bits(self._high, first_bit, end_bit)
        )
        high_values = set_positions[start % SAMPLE_EVERY :][: stop - start] - np.arange(
            start, stop
        )
        low_bits = _unpack_bits(self._low, start * self._width, stop * self._width)
        bit_weights = 1 << np.arange(self._width)
        return (
            high_values << self._width
            | low_bits.reshape(stop - start, self._width) @ bit_weights
        )


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    bits = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return bits[start % 8 :][: stop - start]
