"""Patched frame-of-reference packing of unsigned 32-bit integers.

Values are cut into blocks of 512.  A block stores its minimum and the
differences from it in as many bits as nine in ten of them need; the high bits
of the others (the exceptions) follow in a list.  Byte positions of all blocks
stand in front, so a range is read without unpacking what precedes it.

Layout, little endian: ``PFR1``, value count, block count, exception count
(u32 each); per block its minimum (u32), byte position (u64), first exception
(u32) and bit width (u8); exception offsets in their block (u16) and high bits
(u32); the packed blocks.
"""

from __future__ import annotations

import numpy as np

MAGIC = b"PFR1"
BLOCK = 512
PLAIN_SHARE = 0.9


def pack(values: np.ndarray) -> bytes:
    """Encode an array of unsigned 32-bit integers; an empty one is allowed."""
    values = np.ascontiguousarray(values, "<u4")
    count = len(values)
    blocks = -(-count // BLOCK)
    grid = np.full(blocks * BLOCK, values[-1] if count else 0, "<u4")
    grid[:count] = values
    grid = grid.reshape(blocks, BLOCK)
    lows = grid.min(axis=1) if blocks else np.zeros(0, "<u4")
    grid = grid - lows[:, None]
    bits = np.frexp(grid.astype(np.float64))[1]  # bits that each difference needs
    widths = np.partition(bits, int(PLAIN_SHARE * BLOCK), axis=1)[:, int(PLAIN_SHARE * BLOCK)].astype(np.uint8) if blocks else np.zeros(0, np.uint8)
    row, offset = np.nonzero(bits > widths[:, None])
    high = (grid[row, offset].astype(np.uint64) >> widths[row]).astype("<u4")
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.uint64) * (BLOCK // 8))]).astype("<u8")
    packed = np.zeros(int(starts[-1]), np.uint8)
    for width in np.unique(widths[widths > 0]):
        mine = np.flatnonzero(widths == width)
        raw = np.unpackbits(grid[mine].view(np.uint8).reshape(len(mine), BLOCK, 4), axis=2, bitorder="little", count=int(width))
        at = starts[mine].astype(np.int64)[:, None] + np.arange(int(width) * BLOCK // 8)
        packed[at] = np.packbits(raw.reshape(len(mine), -1), axis=1, bitorder="little")
    first = np.searchsorted(row, np.arange(blocks)).astype("<u4")
    head = np.array([count, blocks, len(row)], "<u4")
    return b"".join([MAGIC, *(x.tobytes() for x in (head, lows.astype("<u4"), starts[:-1], first, widths, offset.astype("<u2"), high, packed))])


def unpack(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode values ``start`` to ``stop`` (all by default), reading only the
    blocks that hold them."""
    if data[:4] != MAGIC:
        raise ValueError("not a packed block file")
    count, blocks, exceptions = (int(x) for x in np.frombuffer(data, "<u4", 3, 4))
    stop = count if stop is None else min(stop, count)
    if start >= stop:
        return np.zeros(0, "<u4")
    at = 16
    parts = []
    for kind, n in (("<u4", blocks), ("<u8", blocks), ("<u4", blocks), ("u1", blocks), ("<u2", exceptions), ("<u4", exceptions)):
        parts.append(np.frombuffer(data, kind, n, at))
        at += parts[-1].nbytes
    lows, starts, first, widths, offsets, high = parts
    a, b = start // BLOCK, -(-stop // BLOCK)
    packed = np.frombuffer(data, np.uint8, offset=at)
    grid = np.zeros((b - a, BLOCK), "<u4")
    for width in np.unique(widths[a:b][widths[a:b] > 0]):
        mine = np.flatnonzero(widths[a:b] == width)
        where = starts[a:b][mine].astype(np.int64)[:, None] + np.arange(int(width) * BLOCK // 8)
        raw = np.unpackbits(packed[where], axis=1, bitorder="little").reshape(len(mine), BLOCK, int(width))
        size = 8 if width <= 8 else 16 if width <= 16 else 32
        wide = np.zeros((len(mine), BLOCK, size), np.uint8)
        wide[:, :, :width] = raw
        grid[mine] = np.packbits(wide, axis=2, bitorder="little").view(f"<u{size // 8}")[:, :, 0]
    e0, e1 = int(first[a]), int(first[b]) if b < blocks else exceptions
    rows = np.repeat(np.arange(b - a), np.diff(np.append(first[a:b], e1).astype(np.int64)))
    grid[rows, offsets[e0:e1]] |= (high[e0:e1].astype(np.uint64) << widths[a:b][rows]).astype("<u4")
    grid += lows[a:b, None]
    return grid.reshape(-1)[start - a * BLOCK:stop - a * BLOCK]
