"""Elias-Fano coding of ascending integers (Vigna, "Quasi-succinct indices", WSDM 2013)."""

import struct
from dataclasses import dataclass
from typing import BinaryIO, Self

import numpy as np

_HEADER = "<IBI"
_SAMPLE_INTERVAL = 256


def _unpack_bits(data: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Return the bits in ``[start, stop)``, unpacking only the bytes that contain them."""
    bits = np.unpackbits(data[start // 8 : -(-stop // 8)], bitorder="little")
    return bits[start % 8 :][: stop - start]


@dataclass(frozen=True)
class EliasFano:
    """A sorted sequence of n values up to u, stored in just over n * (2 + log2(u / n)) bits.

    The low ``width`` bits of each value are packed in ``low``. Its upper bits plus its index give
    the position of a set bit in ``high``. ``samples`` stores the position of every 256th set bit,
    so selecting a value reads a short range of ``high`` instead of scanning from the start.
    """

    count: int
    width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode a non-decreasing sequence of unsigned 64-bit values."""
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("Elias-Fano coding needs ascending values")
        count = len(values)
        max_value = int(values.max(initial=0))
        width = max(0, (max_value // max(count, 1)).bit_length() - 1)
        all_bits = np.unpackbits(values.astype("<u8").view(np.uint8), bitorder="little")
        low = np.packbits(all_bits.reshape(count, 64)[:, :width], bitorder="little")
        set_positions = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
        high = np.zeros((max_value >> width) + count, bool)
        high[set_positions] = True
        samples = set_positions[::_SAMPLE_INTERVAL].astype("<u4")
        return cls(count, width, low, np.packbits(high, bitorder="little"), samples)

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in the index range ``[start, stop)``."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"{start}:{stop} is outside the {self.count} values")
        if start == stop:
            return np.empty(0, np.uint64)
        start_sample, offset = divmod(start, _SAMPLE_INTERVAL)
        stop_sample = -(-stop // _SAMPLE_INTERVAL)
        start_bit = int(self.samples[start_sample])
        is_past_last_sample = stop_sample >= len(self.samples)
        stop_bit = (
            len(self.high) * 8
            if is_past_last_sample
            else int(self.samples[stop_sample])
        )
        set_positions = (
            start_bit
            + np.flatnonzero(_unpack_bits(self.high, start_bit, stop_bit))[offset:][
                : stop - start
            ]
        )
        upper = (set_positions - np.arange(start, stop)).astype(np.uint64) << np.uint64(
            self.width
        )
        low_bits = _unpack_bits(self.low, start * self.width, stop * self.width)
        all_bits = np.zeros((stop - start, 64), np.uint8)
        all_bits[:, : self.width] = low_bits.reshape(stop - start, self.width)
        return upper | np.packbits(all_bits, bitorder="little").view("<u8")

    def to_bytes(self) -> bytes:
        """Serialize as a header (count, width, size of ``high``) followed by the three arrays."""
        header = struct.pack(_HEADER, self.count, self.width, len(self.high))
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> Self:
        """Deserialize the output of :meth:`to_bytes` from a stream."""
        count, width, high_bytes = struct.unpack(
            _HEADER, stream.read(struct.calcsize(_HEADER))
        )
        low = np.frombuffer(stream.read(-(-count * width // 8)), np.uint8)
        high = np.frombuffer(stream.read(high_bytes), np.uint8)
        samples = np.frombuffer(stream.read(-(-count // _SAMPLE_INTERVAL) * 4), "<u4")
        return cls(count, width, low, high, samples)
