"""PNG files held as bytes, decoded to pixels inside a task."""

from __future__ import annotations

import struct
import zlib

import numpy as np

_CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}


def _unfilter(rows: np.ndarray, step: int) -> np.ndarray:
    """Undo the prediction of each row (first byte) from its left and upper neighbours."""
    out = np.zeros((len(rows), rows.shape[1] - 1), np.uint8)
    above = np.zeros(out.shape[1], np.uint8)
    for y, (kind, row) in enumerate(zip(rows[:, 0], rows[:, 1:], strict=True)):
        if kind == 0:
            out[y] = row
        elif kind == 1:
            out[y] = row.reshape(-1, step).cumsum(axis=0, dtype=np.uint8).ravel()
        elif kind == 2:
            out[y] = row + above
        elif kind in (3, 4):
            line = [0] * step
            for i, (value, b) in enumerate(zip(row.tolist(), above.tolist(), strict=True)):
                a, c = line[i], int(above[i - step]) if i >= step else 0
                if kind == 3:
                    guess = (a + b) // 2
                else:
                    near = [abs(b - c), abs(a - c), abs(a + b - 2 * c)]
                    guess = (a, b, c)[near.index(min(near))]
                line.append((value + guess) & 255)
            out[y] = line[step:]
        else:
            raise ValueError(f"unknown PNG filter {kind}")
        above = out[y]
    return out


def png_pixels(data: bytes) -> np.ndarray:
    """Height x width x channels of an 8-bit PNG file without interlacing or palette; colours
    come as blue, green, red. Raises ValueError for anything else, also if it is cut off."""
    try:
        if data[:8] != b"\x89PNG\r\n\x1a\n":
            raise ValueError("not a PNG file")
        at, packed, header, ended = 8, [], None, False
        while at < len(data) and not ended:
            size, kind = struct.unpack(">I4s", data[at : at + 8])
            chunk = data[at + 8 : at + 8 + size]
            if struct.unpack(">I", data[at + 8 + size : at + 12 + size])[0] != zlib.crc32(kind + chunk):
                raise ValueError("damaged PNG file")
            if kind == b"IHDR":
                header = struct.unpack(">IIBBBBB", chunk)
            elif kind == b"IDAT":
                packed.append(chunk)
            ended, at = kind == b"IEND", at + 12 + size
        if not ended or header is None:
            raise ValueError("PNG file without an end")
        width, height, depth, colour, _, _, interlaced = header
        if depth != 8 or colour not in _CHANNELS or interlaced:
            raise ValueError("only plain 8-bit PNG files can be read")
        channels = _CHANNELS[colour]
        rows = np.frombuffer(zlib.decompress(b"".join(packed)), np.uint8).reshape(height, 1 + width * channels)
    except (struct.error, zlib.error) as exc:
        raise ValueError("damaged PNG file") from exc
    pixels = _unfilter(rows, channels).reshape(height, width, channels)
    return pixels[:, :, [2, 1, 0, *range(3, channels)]] if channels >= 3 else pixels
