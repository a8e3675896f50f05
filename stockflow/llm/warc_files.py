"""The ``.warc.zst`` container: a dictionary in a skippable frame, then one frame per record.

Small records compress poorly on their own, and a single stream does not allow random access. With
a shared dictionary, each record compresses well and can still be read from its offset.
"""

import io
import math
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import zstandard
from pyarrow import fs

# The magic number of the skippable frame that the format reserves for the dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
FRAME_HEADER_FORMAT = "<II"
RECORD_END = b"\r\n\r\n"

DICTIONARY_BYTES = 112_640
TRAINING_BYTES = 4 << 20
SAMPLE_BYTES = 32 << 10
MIN_SAMPLES = 16

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*([0-9]+)", re.IGNORECASE | re.MULTILINE
)


def write_archive(
    uri: str, records: Iterator[bytes], max_bytes: int, level: int
) -> tuple[int, int] | None:
    """Write records until the file reaches ``max_bytes``; return the record count and file size.

    The dictionary is trained on the file's first records. Output goes to a temporary file that is
    renamed once complete, so a retried task overwrites it. If there are no records, no file is
    written and None is returned.
    """
    training_records, size = [], 0
    while size < min(TRAINING_BYTES, max_bytes) and (record := next(records, None)):
        training_records.append(record)
        size += len(record)
    if not training_records:
        return None
    dictionary = _train_dictionary(training_records, level)
    dict_bytes = zstandard.compress(dictionary.as_bytes(), level)
    compressor = zstandard.ZstdCompressor(level, dictionary, write_checksum=True)
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.open"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        size = file.write(
            struct.pack(FRAME_HEADER_FORMAT, DICTIONARY_MAGIC, len(dict_bytes))
            + dict_bytes
        )
        for record_count, record in enumerate(
            chain(training_records, records), start=1
        ):
            size += file.write(compressor.compress(record))
            if size >= max_bytes and record_count >= len(training_records):
                break
    filesystem.move(temp_path, path)
    return record_count, size


def read_archive(uri: str) -> Iterator[tuple[str, bytes]]:
    """Yield the header and content block of each record. A corrupt record raises an error."""
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as file:
        magic, size = struct.unpack(
            FRAME_HEADER_FORMAT, file.read(struct.calcsize(FRAME_HEADER_FORMAT))
        )
        dictionary = None
        if magic == DICTIONARY_MAGIC:
            dict_bytes = file.read(size)
            if dict_bytes.startswith(zstandard.FRAME_HEADER):
                dict_bytes = (
                    zstandard.ZstdDecompressor().decompressobj().decompress(dict_bytes)
                )
            dictionary = zstandard.ZstdCompressionDict(dict_bytes)
        else:
            file.seek(0)
        for record in _decompress_frames(
            file, zstandard.ZstdDecompressor(dictionary), uri
        ):
            header, _, body = record.partition(RECORD_END)
            length_match = _CONTENT_LENGTH_PATTERN.search(header)
            has_valid_length = (
                length_match and body[int(length_match[1]) :] == RECORD_END
            )
            if not (header.startswith(b"WARC/") and has_valid_length):
                raise ValueError(f"{uri} has a frame that is not one WARC record")
            yield header.decode(errors="replace"), body[: -len(RECORD_END)]


def _decompress_frames(
    file: io.IOBase, decompressor: zstandard.ZstdDecompressor, uri: str
) -> Iterator[bytes]:
    buffer = b""
    while buffer := buffer or file.read(SAMPLE_BYTES):
        frame = decompressor.decompressobj()
        parts = [frame.decompress(buffer)]
        while not frame.eof:
            if not (buffer := file.read(SAMPLE_BYTES)):
                raise ValueError(f"{uri} ends within a record")
            parts.append(frame.decompress(buffer))
        buffer = frame.unused_data
        if record := b"".join(parts):
            yield record


def _train_dictionary(
    records: Iterable[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    samples = [record[:SAMPLE_BYTES] for record in records]
    dict_size = min(DICTIONARY_BYTES, max(sum(map(len, samples)) // 30, 1024))
    # Training fails with too few samples, so repeat them for very small archives.
    samples *= math.ceil(MIN_SAMPLES / len(samples))
    return zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, split_point=1.0, level=level
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
