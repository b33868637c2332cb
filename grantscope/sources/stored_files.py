"""Read uncompressed and gzip files as streams, so that a single bad file cannot fail a job.

A file may exceed the row size limit, decompress to a thousand times its size, be corrupt, or be deleted
between listing and reading. A task buffers a few megabytes at a time and reports errors in the ``fault`` column.
Storage errors still fail the task, so that an outage is never mistaken for tampering.
"""

import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from grantscope import folders
from grantscope.sources.json_streams import iter_json_pieces
from grantscope.sources.listings import repartition_by_size

DAMAGED = "damaged archive"
GONE = "gone before it was read"
PART_BYTES = 2**22
MAX_ELEMENT_CHARACTERS = 2**25

_DIGEST_SCHEMA = pa.schema({"file_sha256": pa.string(), "fault": pa.string()})
_PART_SCHEMA = pa.schema(
    [*_DIGEST_SCHEMA, ("content", pa.binary()), ("first_position", pa.int32())]
)
_FAULT_BY_EXCEPTION = {
    FileNotFoundError: GONE,
    gzip.BadGzipFile: DAMAGED,
    EOFError: DAMAGED,
    zlib.error: DAMAGED,
}
_CHUNK_BYTES = 2**20


class _HashingReader(io.RawIOBase):
    """A stream wrapper that hashes a file's decompressed bytes as they are read."""

    def __init__(self, stream: io.IOBase) -> None:
        self._stream = stream
        self._digest = hashlib.sha256()

    def readable(self) -> bool:
        return True

    def read(self, size: int) -> bytes:
        self._digest.update(chunk := self._stream.read(size))
        return chunk

    def sha256(self) -> str:
        """Read to EOF and return the digest of the entire file."""
        while self.read(_CHUNK_BYTES):
            pass
        return self._digest.hexdigest()

    def pieces(self, list_key: str) -> Iterator[dict]:
        text_stream = io.TextIOWrapper(self, "utf-8", "replace", newline="")
        return iter_json_pieces(text_stream, (), [list_key], MAX_ELEMENT_CHARACTERS)


Opener = Callable[[], AbstractContextManager[_HashingReader]]


def with_digests(listing: DataFrame, root: str) -> DataFrame:
    """Add the ``file_sha256`` of each listed file's decompressed bytes, or a ``fault`` if it cannot be read."""
    return _flat_map_files(listing, root, digest_of, _DIGEST_SCHEMA)


def read_file_parts(
    listing: DataFrame, root: str, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Like :func:`with_digests`, but also add each file's ``content``, split across rows if it exceeds ``part_bytes``.

    Each part is a JSON object holding a slice of the array named in the ``list_key`` column, starting at
    ``first_position``. A large file that is not one complete JSON object yields a ``fault`` instead of content,
    and one without a ``list_key`` yields only its digest. The digest always matches the bytes the parts came from.

    Parts of files that are large on disk are rebalanced to distribute parsing across all tasks.
    """
    read = partial(
        _flat_map_files,
        root=root,
        read=partial(parts_of, part_bytes=part_bytes),
        added=_PART_SCHEMA,
    )
    is_large = F.col("size") > part_bytes
    if listing.where(is_large).isEmpty():
        return read(listing)
    return read(listing.where(~is_large)).union(
        read(listing.where(is_large)).hint("rebalance", "path", "first_position")
    )


@contextmanager
def opened(file_system: fs.FileSystem, path: str) -> Iterator[_HashingReader]:
    """Open a file as a hashing reader, decompressing it if its name ends in ``.gz``."""
    with file_system.open_input_stream(path, compression=None) as stream:
        yield _HashingReader(
            gzip.GzipFile(fileobj=stream, mode="rb") if path.endswith(".gz") else stream
        )


def digest_of(opener: Opener) -> Iterator[dict]:
    """Yield the single :func:`with_digests` row for a file."""
    try:
        with opener() as reader:
            yield {"file_sha256": reader.sha256()}
    except tuple(_FAULT_BY_EXCEPTION) as error:
        yield {"fault": _FAULT_BY_EXCEPTION[type(error)]}


def parts_of(opener: Opener, list_key: str | None, part_bytes: int) -> Iterator[dict]:
    """Yield the :func:`read_file_parts` rows for a file. Large files are read twice, as validity is only known at EOF."""
    try:
        file_info, member_no = _inspect_file(opener, list_key, part_bytes)
    except tuple(_FAULT_BY_EXCEPTION) as error:
        file_info, member_no = {"fault": _FAULT_BY_EXCEPTION[type(error)]}, None
    if member_no is None:
        yield {**file_info, "first_position": 0}
        return

    def build_part() -> dict:
        text = f"{{{json.dumps(list_key)}:[{','.join(elements)}]}}"
        return {**file_info, "content": text.encode(), "first_position": first_position}

    first_position, elements, buffered_chars = 0, [], 0
    with opener() as reader:
        for fragment in reader.pieces(list_key):
            if "text" in fragment and fragment["member_no"] == member_no:
                if elements and buffered_chars + len(fragment["text"]) > part_bytes:
                    yield build_part()
                    first_position, elements, buffered_chars = (
                        fragment["position"],
                        [],
                        0,
                    )
                elements.append(fragment["text"])
                buffered_chars += len(fragment["text"]) + 1
        if reader.sha256() != file_info["file_sha256"]:
            raise OSError(
                "A file changed between two readings; the task must start again"
            )
    yield build_part()


def _inspect_file(
    opener: Opener, list_key: str | None, part_bytes: int
) -> tuple[dict, int | None]:
    """Return the file-level fields and the index of the JSON member to split into parts, if any."""
    with opener() as reader:
        head = bytearray()
        while len(head) <= part_bytes and (
            chunk := reader.read(io.DEFAULT_BUFFER_SIZE + len(head))
        ):
            head += chunk
        if len(head) <= part_bytes:
            return {"file_sha256": reader.sha256(), "content": bytes(head)}, None
        if list_key is None:
            return {"file_sha256": reader.sha256()}, None
    with opener() as reader:
        *members, parse_status = (
            fragment for fragment in reader.pieces(list_key) if "text" not in fragment
        )
        file_info = {"file_sha256": reader.sha256(), "fault": parse_status["reason"]}
    if members:
        return file_info, members[0]["member_no"]
    return {**file_info, "content": None if file_info["fault"] else b"{}"}, None


def _flat_map_files(
    listing: DataFrame, root: str, read: Callable[..., Iterator[dict]], added: pa.Schema
) -> DataFrame:
    """Flat-map ``read`` over the listed files, passing ``list_key`` if present and keeping the listing's columns."""
    uri = folders.resolve_arrow_uri(listing.sparkSession, root)
    input_cols = {"path", "list_key"} & set(listing.columns)

    def build_batch(files: pa.RecordBatch, rows: list[dict]) -> pa.RecordBatch:
        inputs = files.take([row["file_no"] for row in rows])
        results = pa.RecordBatch.from_pylist(rows, added)
        return pa.record_batch(
            [*inputs.columns, *results.columns], [*files.schema.names, *added.names]
        )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = fs.FileSystem.from_uri(uri)
        for files in batches:
            rows, buffered_bytes = [], 0
            for file_no, file in enumerate(files.select(list(input_cols)).to_pylist()):
                for row in read(
                    partial(opened, file_system, f"{base_path}/{file.pop('path')}"),
                    **file,
                ):
                    rows.append({**row, "file_no": file_no})
                    if (
                        buffered_bytes := buffered_bytes
                        + len(row.get("content") or b"")
                    ) > _CHUNK_BYTES:
                        yield build_batch(files, rows)
                        rows, buffered_bytes = [], 0
            if rows:
                yield build_batch(files, rows)

    return repartition_by_size(listing).mapInArrow(
        read_files, StructType([*listing.schema, *from_arrow_schema(added)])
    )
