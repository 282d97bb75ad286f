"""Elias-Fano encoding of sorted integers, with a select index for random access."""

import struct
from dataclasses import dataclass

import numpy as np

SELECT_STEP = 256
# Header fields: value count, low bits per value, and size of the high-bits array in bytes.
HEADER_FORMAT = "<IBI"
MAX_VALUES = 2**30


@dataclass(frozen=True, eq=False)
class EliasFano:
    """A compressed sequence of ``n`` values up to ``u``, using about ``2 + log2(u / n)`` bits per value.

    The low bits of each value are bit-packed. The high bits are stored as unary-coded gaps: value ``i``
    sets bit ``high + i``. ``samples`` holds the position of every 256th set bit, so a lookup unpacks only
    the bits between two samples.
    """

    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of unsigned 64-bit integers."""
        values = np.asarray(values, np.uint64)
        if len(values) > MAX_VALUES or (values[1:] < values[:-1]).any():
            raise ValueError(
                f"there must be at most {MAX_VALUES} values, in ascending order"
            )
        low_bits = max(
            0, (int(values.max(initial=0)) // max(1, len(values))).bit_length() - 1
        )
        value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        lows = np.unpackbits(value_bytes, axis=1, bitorder="little")[:, :low_bits]
        positions = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(
            len(values)
        )
        highs = np.zeros(positions.max(initial=-1) + 1, np.uint8)
        highs[positions] = 1
        packed = (
            np.packbits(bits.ravel(), bitorder="little") for bits in (lows, highs)
        )
        return cls(
            len(values), low_bits, *packed, positions[::SELECT_STEP].astype("<u4")
        )

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in the index range ``[start, stop)``."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(
                f"places {start} to {stop} are not among {self.count} values"
            )
        if start == stop:
            return np.zeros(0, np.uint64)
        first_sample = start // SELECT_STEP
        next_sample = (stop - 1) // SELECT_STEP + 1
        first_bit = int(self.samples[first_sample])
        last_bit = (
            int(self.samples[next_sample])
            if next_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        positions = (
            first_bit
            + np.flatnonzero(_unpack_bits(self.highs, first_bit, last_bit))[
                start % SELECT_STEP :
            ]
        )
        highs = (positions[: stop - start] - np.arange(start, stop)).astype(np.uint64)
        lows = _unpack_bits(
            self.lows, start * self.low_bits, stop * self.low_bits
        ).reshape(stop - start, self.low_bits)
        return (highs << np.uint64(self.low_bits)) | (
            lows @ (1 << np.arange(self.low_bits, dtype=np.uint64))
        )

    def to_bytes(self) -> bytes:
        """Serialise the header, samples, low bits and high bits, in that order."""
        header = struct.pack(HEADER_FORMAT, self.count, self.low_bits, len(self.highs))
        return b"".join(
            [header, self.samples.tobytes(), self.lows.tobytes(), self.highs.tobytes()]
        )

    @classmethod
    def read(cls, file) -> "EliasFano":
        """Deserialise the output of ``to_bytes`` from a binary file."""
        count, low_bits, high_bytes = struct.unpack(
            HEADER_FORMAT, file.read(struct.calcsize(HEADER_FORMAT))
        )
        samples = np.frombuffer(file.read(4 * -(-count // SELECT_STEP)), "<u4")
        lows, highs = (
            np.frombuffer(file.read(size), np.uint8)
            for size in (-(-count * low_bits // 8), high_bytes)
        )
        return cls(count, low_bits, lows, highs, samples)


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
