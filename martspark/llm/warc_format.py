"""WARC 1.1 records in the Zstandard container format: a dictionary frame, then one frame per record."""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic number and header layout of the skippable frame that stores the dictionary.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"
_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    headers: Mapping[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        lines = [
            f"{name}: {value}"
            for name, value in {
                **self.headers,
                "Content-Length": len(self.block),
            }.items()
        ]
        return b"".join(
            (
                "\r\n".join(["WARC/1.1", *lines]).encode(),
                _BLANK_LINE,
                self.block,
                _BLANK_LINE,
            )
        )

    def payload(self) -> bytes:
        """Return the HTTP message body."""
        return self.block.partition(_BLANK_LINE)[2]


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Return the leading frame containing the compressed dictionary, or empty bytes if there is no dictionary."""
    compressed = zstandard.compress(dictionary)
    return (
        struct.pack(_FRAME_HEADER_FORMAT, DICTIONARY_FRAME_MAGIC, len(compressed))
        + compressed
        if dictionary
        else b""
    )


def create_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor whose frames include the content size, checksum and dictionary id, as the format requires."""
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level, dict_data=dict_data, write_checksum=True)


def create_decompressor(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Create a decompressor from the embedded dictionary, if any, leaving ``file`` positioned at the first record."""
    magic, size = struct.unpack(
        _FRAME_HEADER_FORMAT, file.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != DICTIONARY_FRAME_MAGIC:
        file.seek(0)
        return zstandard.ZstdDecompressor()
    frame_data = file.read(size)
    dictionary = (
        zstandard.decompress(frame_data)
        if frame_data.startswith(zstandard.FRAME_HEADER)
        else frame_data
    )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def iter_records(file: BinaryIO) -> Iterator[Record]:
    """Stream records from a file, holding one in memory at a time. Raise if the file is corrupt or truncated."""
    decompressor = create_decompressor(file)
    buffer = b""
    while buffer := buffer or file.read(1 << 16):
        frame_decoder = decompressor.decompressobj()
        parts = [frame_decoder.decompress(buffer)]
        while not frame_decoder.eof:
            if not (chunk := file.read(1 << 16)):
                raise ValueError("The archive ends within a record.")
            parts.append(frame_decoder.decompress(chunk))
        buffer = frame_decoder.unused_data
        yield parse_record(b"".join(parts))


def parse_record(data: bytes) -> Record:
    raw_headers, _, body = data.partition(_BLANK_LINE)
    version, *lines = raw_headers.decode().split("\r\n")
    headers = {
        name: value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or body[int(headers["Content-Length"]) :] != _BLANK_LINE
    ):
        raise ValueError("A frame does not hold exactly one WARC record.")
    return Record(headers, body[: -len(_BLANK_LINE)])
