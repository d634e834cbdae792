"""Read image format and dimensions from the header without decoding pixel data."""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, expr

from kerbsight.storage import FileClient

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
PNG_HEADER_BYTES = 24
JPEG_SIGNATURE = b"\xff\xd8"

# JPEG marker codes (ITU-T T.81, table B.1): frame headers, markers without a payload, and the end of the headers.
_FRAME_MARKERS = frozenset(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
_STANDALONE_MARKERS = frozenset(range(0xD0, 0xD9)) | {0x01}
_STOP_MARKERS = frozenset({0x00, 0xD9, 0xDA})

_HEADER_SCHEMA = "image_format STRING, image_width BIGINT, image_height BIGINT"
_HEADER_ARROW_TYPE = pa.struct(
    {"image_format": pa.string(), "image_width": pa.int64(), "image_height": pa.int64()}
)
_MAX_CONCURRENT_READS = 8


def _read_jpeg_size(stream: BinaryIO) -> tuple[int, int] | None:
    """Read width and height from the JPEG frame header, skipping earlier segments and any thumbnails they contain."""
    stream.seek(len(JPEG_SIGNATURE))
    while stream.read(1) == b"\xff":
        marker = stream.read(1)
        while marker == b"\xff":
            marker = stream.read(1)
        if not marker or marker[0] in _STOP_MARKERS:
            break
        if marker[0] in _FRAME_MARKERS:
            frame_header = stream.read(7)
            return (
                struct.unpack(">3xHH", frame_header)[::-1]
                if len(frame_header) == 7
                else None
            )
        if marker[0] not in _STANDALONE_MARKERS:
            length = int.from_bytes(stream.read(2), "big")
            if length < 2 or len(stream.read(length - 2)) < length - 2:
                break
    return None


def read_header(stream: BinaryIO) -> tuple[str, int, int] | None:
    """Return ``(format, width, height)``, or ``None`` if the stream is not a PNG or JPEG with positive dimensions."""
    prefix = stream.read(PNG_HEADER_BYTES)
    if prefix.startswith(JPEG_SIGNATURE):
        image_format = "jpeg"
        size = _read_jpeg_size(stream)
    elif (
        prefix.startswith(PNG_SIGNATURE)
        and prefix[12:16] == b"IHDR"
        and len(prefix) == PNG_HEADER_BYTES
    ):
        image_format = "png"
        size = struct.unpack(">II", prefix[16:])
    else:
        return None
    return (image_format, *size) if size and all(size) else None


def _parse_jpeg_headers(contents: pa.Array) -> pa.Array:
    """Parse a batch of JPEG headers. Non-JPEG rows arrive as nulls and are excluded from the Python loop."""
    headers = [
        read_header(pa.BufferReader(content.as_buffer()))
        for content in contents.drop_null()
    ]
    is_jpeg = contents.is_valid().to_numpy(zero_copy_only=False)
    return pa.array(headers, _HEADER_ARROW_TYPE).take(
        pa.array(is_jpeg.cumsum() - 1, mask=~is_jpeg)
    )


def _read_file_headers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    file_client = FileClient()

    def fetch_header(uri: str) -> tuple[str, int, int] | None:
        with io.BufferedReader(file_client.open(uri), buffer_size=4096) as stream:
            return read_header(stream)

    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        for uris in batches:
            yield pa.array(
                list(pool.map(fetch_header, uris.to_pylist())), _HEADER_ARROW_TYPE
            )


def parse_image_header(content: str) -> Column:
    """Parse the image header in a binary column into a struct, or null if it is unreadable.

    PNG dimensions are at a fixed offset and are read in the JVM. JPEG offsets vary, so only JPEGs are sent to Python.
    """

    def has_bytes_at(position: int, expected: bytes) -> str:
        return (
            f"substring({content}, {position}, {len(expected)}) = X'{expected.hex()}'"
        )

    width, height = (
        f"try_cast(conv(hex(substring({content}, {position}, 4)), 16, 10) AS BIGINT)"
        for position in (17, 21)
    )
    is_png = f"{has_bytes_at(1, PNG_SIGNATURE)} AND {has_bytes_at(13, b'IHDR')} AND length({content}) >= {PNG_HEADER_BYTES}"
    png_header = f"struct('png' AS image_format, {width} AS image_width, {height} AS image_height)"
    jpeg_content = expr(f"if({has_bytes_at(1, JPEG_SIGNATURE)}, {content}, NULL)")
    return coalesce(
        expr(f"if({is_png} AND least({width}, {height}) > 0, {png_header}, NULL)"),
        arrow_udf(_parse_jpeg_headers, _HEADER_SCHEMA)(jpeg_content),
    )


def read_image_file_header(uri: str) -> Column:
    """Read an image header from storage, fetching only the leading bytes needed to find its dimensions."""
    return arrow_udf(_read_file_headers, _HEADER_SCHEMA)(uri)
