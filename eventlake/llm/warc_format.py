"""The ``.warc.zst`` file format: a dictionary in a skippable frame, followed by one frame per record.

See ISO 28500 for WARC 1.1, and the IIPC's "Zstandard Compression for WARC Files".
"""

import io
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

import zstandard

from eventlake.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

SUFFIX = ".warc.zst"
VERSION_LINE = "WARC/1.1"
BLANK_LINE = b"\r\n\r\n"

# A skippable frame header holds a magic number and a length. DICTIONARY_MAGIC identifies a dictionary frame.
FRAME_HEAD, FRAME_HEAD_BYTES = "<II", 8
DICTIONARY_MAGIC = 0x184D2A5D

# Dictionary training needs at least this many samples, so samples are repeated for very small files.
MIN_TRAINING_SAMPLES = 16


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, omitting fields whose value is ``None``."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return b"".join(
        [
            format_header(VERSION_LINE, {**fields, "Content-Length": len(block)}),
            block,
            BLANK_LINE,
        ]
    )


def write_dictionary_frame(
    output: BinaryIO, samples: Sequence[bytes], dict_size: int, level: int
) -> zstandard.ZstdCompressor:
    """Train a dictionary on sample records, write its frame, and return a compressor that uses it."""
    samples = list(samples) * -(-MIN_TRAINING_SAMPLES // len(samples))
    dictionary = zstandard.train_dictionary(
        dict_size, samples, k=min(dict_size, 1024), d=8, level=level
    )
    compressed = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    output.write(
        struct.pack(FRAME_HEAD, DICTIONARY_MAGIC, len(compressed)) + compressed
    )
    return zstandard.ZstdCompressor(level, dict_data=dictionary, write_checksum=True)


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and content block from a seekable file. The dictionary is optional."""
    reader = zstandard.ZstdDecompressor(_read_dictionary(file)).stream_reader(
        file, read_across_frames=True
    )
    stream = io.BufferedReader(reader)
    while first_line := stream.readline():
        if not first_line.startswith(b"WARC/"):
            raise ValueError(f"Not the start of a WARC record: {first_line[:40]!r}")
        fields = read_header_fields(stream)
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(f"The record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to the next blank line, keyed by lowercase name."""
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip(" \t")
    return fields


def _read_dictionary(file: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    magic, length = struct.unpack(
        FRAME_HEAD, file.read(FRAME_HEAD_BYTES).ljust(FRAME_HEAD_BYTES)
    )
    if magic != DICTIONARY_MAGIC:
        file.seek(0)
        return None
    dict_data = file.read(length)
    if dict_data.startswith(zstandard.FRAME_HEADER):
        dict_data = zstandard.ZstdDecompressor().decompressobj().decompress(dict_data)
    return zstandard.ZstdCompressionDict(dict_data)
