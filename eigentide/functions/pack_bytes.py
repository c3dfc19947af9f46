"""Lossless binary codec for a single column, vectorised across packs.

A plain pack stores eight bytes per cell: a double or a delta-encoded integer. Deltas and readings with few decimal
places usually span a small range, so a pack uses frame-of-reference encoding whenever that is smaller. A compressed
pack consists of a header, a fixed-width code per cell holding its offset from the header's base, and finally the
plain values of the cells whose code is 0.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_POWERS_OF_TEN = np.array([float(10**decimals) for decimals in range(13)])
_MAX_ENCODED_INT = 1 << 52


def encode(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode the doubles or integers between each pair of consecutive ``bounds`` as one pack."""
    starts, sizes = bounds[:-1], np.diff(bounds)
    if values.dtype == np.int64:
        integers = plain = np.diff(values, prepend=0)
        plain[starts], decimals = values[starts], 0
        is_encodable = (-_MAX_ENCODED_INT < integers) & (integers < _MAX_ENCODED_INT)
        is_encodable[starts] = False
    else:
        plain = values.view(np.int64)
        decimals = _estimate_decimal_places(values, starts, sizes)
        integers, is_encodable = _scale_to_integers(
            values, np.repeat(_POWERS_OF_TEN[decimals], sizes)
        )
    bases = (
        np.minimum.reduceat(np.where(is_encodable, integers, _MAX_ENCODED_INT), starts)
        - 1
    )
    codes = (integers - np.repeat(bases, sizes)) * is_encodable
    widths = np.searchsorted(
        256 ** np.arange(7), np.maximum.reduceat(codes, starts), "right"
    )
    n_plain = sizes - np.add.reduceat(is_encodable, starts, dtype=np.int64)
    is_compressed = 8 + widths * sizes + 8 * n_plain < 8 * sizes
    widths = widths * is_compressed
    n_plain = np.where(is_compressed, n_plain, sizes)

    offsets = np.append(0, np.cumsum(8 * is_compressed + widths * sizes + 8 * n_plain))
    data = np.zeros(offsets[-1] + 8, np.uint8)
    code_offsets = _places(offsets[:-1] + 8 * is_compressed, sizes, widths)
    # Write high bytes first, so any bytes written past the end of a shorter code are later overwritten correctly.
    for byte in reversed(range(widths.max(initial=0))):
        data[byte:][code_offsets] = codes.view(np.uint8)[byte::8]
    words = _words(data)
    words[offsets[:-1][is_compressed]] = (bases << 8 | decimals << 3 | widths)[
        is_compressed
    ]
    words[_places(offsets[1:] - 8 * n_plain, n_plain, 8)] = plain[
        ~(is_encodable & np.repeat(is_compressed, sizes))
    ]
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def decode(
    packs: pa.Array | pa.ChunkedArray, sizes: np.ndarray, whole: bool
) -> np.ndarray:
    """Decode packs with the cell counts in ``sizes``, as integers if ``whole`` is set and as doubles otherwise."""
    lengths = pc.binary_length(packs).to_numpy().astype(np.int64)
    words = _words(b"".join([*packs.to_numpy(zero_copy_only=False), bytes(8)]))
    ends = np.cumsum(lengths)
    is_compressed = lengths < 8 * sizes
    headers = words[ends - lengths] * is_compressed
    widths = headers & 7
    code_starts = ends - lengths + 8 * is_compressed
    codes = words[_places(code_starts, sizes, widths)] & np.repeat(
        (1 << 8 * widths) - 1, sizes
    )
    values = codes + np.repeat(headers >> 8, sizes)
    if not whole:
        values = values / np.repeat(_POWERS_OF_TEN[headers >> 3 & 31], sizes)
    plain_starts = code_starts + widths * sizes
    values.view(np.int64)[codes == 0] = words[
        _places(plain_starts, (ends - plain_starts) // 8, 8)
    ]
    if not whole:
        return values
    # Deltas and cumulative sums wrap identically on overflow, so even extreme values round-trip exactly.
    prefix_sums = np.append(0, np.cumsum(values))
    return prefix_sums[1:] - np.repeat(prefix_sums[np.cumsum(sizes) - sizes], sizes)


def _estimate_decimal_places(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Estimate each pack's decimal places from a sample. Cells that need more are stored uncompressed."""
    samples = values[starts + sizes * np.arange(4)[:, None] // 4]
    required_decimals = np.zeros(samples.shape, np.int64)
    for decimals, power in reversed(list(enumerate(_POWERS_OF_TEN))):
        required_decimals[_scale_to_integers(samples, power)[1]] = decimals
    return required_decimals.max(axis=0)


def _scale_to_integers(
    values: np.ndarray, powers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``values * powers`` rounded to integers, and a mask of the values that round-trip bit for bit."""
    with np.errstate(over="ignore", invalid="ignore"):
        rounded = np.rint(values * powers)
    integers = np.where(np.abs(rounded) < _MAX_ENCODED_INT, rounded, 0).astype(np.int64)
    return integers, (integers / powers).view(np.int64) == values.view(np.int64)


def _places(
    starts: np.ndarray, counts: np.ndarray, strides: np.ndarray | int
) -> np.ndarray:
    """Return ``counts`` byte offsets per pack, beginning at ``starts`` and spaced ``strides`` apart."""
    base_offsets = np.repeat(starts - strides * (np.cumsum(counts) - counts), counts)
    return base_offsets + np.arange(len(base_offsets)) * (
        strides if np.isscalar(strides) else np.repeat(strides, counts)
    )


def _words(data: bytes | np.ndarray) -> np.ndarray:
    """Return an overlapping int64 view with one element starting at each byte offset."""
    return np.ndarray(len(data) - 7, np.int64, data, strides=(1,))
