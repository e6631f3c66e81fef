"""PNG and BMP encoders for small synthetic test images."""

import struct
import zlib

import numpy as np

ADAM7 = np.array(
    [
        [int(digit) for digit in row]
        for row in "16462646 77777777 56565656 77777777 36463646 77777777 56565656 77777777".split()
    ]
)


def make_random_pixels(
    height: int, width: int, channels: int = 3, seed: int = 0
) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), dtype=np.uint8
    )


def plain(height: int, width: int, colour: tuple[int, int, int]) -> np.ndarray:
    return np.full((height, width, 3), colour, np.uint8)


def _apply_png_filters(samples: np.ndarray, filters: list[int]) -> bytes:
    padded = np.pad(samples.astype(int), ((1, 0), (1, 0), (0, 0)))
    data = bytearray()
    for y in range(len(samples)):
        filter_type = filters[y % len(filters)]
        data.append(filter_type)
        for x, channel in np.ndindex(samples.shape[1:]):
            left, up, upper_left = (
                padded[y + 1, x, channel],
                padded[y, x + 1, channel],
                padded[y, x, channel],
            )
            paeth = min(
                (left, up, upper_left),
                key=lambda value: abs(left + up - upper_left - value),
            )
            data.append(
                (
                    padded[y + 1, x + 1, channel]
                    - (0, left, up, (left + up) // 2, paeth)[filter_type]
                )
                % 256
            )
    return bytes(data)


def png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def png(
    samples: np.ndarray,
    filters=(0,),
    palette: np.ndarray | None = None,
    interlaced: bool = False,
) -> bytes:
    height, width, channels = samples.shape
    passes = [samples]
    if interlaced:
        pattern = ADAM7[np.ix_(np.arange(height) % 8, np.arange(width) % 8)]
        masks = [pattern == pass_number for pass_number in range(1, 8)]
        passes = [
            samples[np.ix_(mask.any(axis=1), mask.any(axis=0))]
            for mask in masks
            if mask.any()
        ]
    colour_type = 3 if palette is not None else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    data = zlib.compress(
        b"".join(
            _apply_png_filters(pass_samples, list(filters)) for pass_samples in passes
        )
    )
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            png_chunk(
                b"IHDR",
                struct.pack(
                    ">IIBBBBB", width, height, 8, colour_type, 0, 0, interlaced
                ),
            ),
            png_chunk(b"PLTE", palette.tobytes()) if palette is not None else b"",
            png_chunk(b"IDAT", data[:5]),
            png_chunk(b"IDAT", data[5:]),
            png_chunk(b"IEND", b""),
        ]
    )


def bmp(image: np.ndarray, top_down: bool = False) -> bytes:
    height, width, _ = image.shape
    data = b"".join(
        row[:, ::-1].tobytes() + bytes(-3 * width % 4)
        for row in (image if top_down else image[::-1])
    )
    header = struct.pack(
        "<IiiHHI", 40, width, -height if top_down else height, 1, 24, 0
    ) + bytes(20)
    return b"BM" + struct.pack("<III", 54 + len(data), 0, 54) + header + data
