"""Incrementally split JSON files into object members and array elements, so a file need not fit in one row.

Python only finds value boundaries. Spark parses the fragments after they have been distributed across tasks.
"""

import io
import json
import math
import re
from collections.abc import Collection, Iterator
from typing import TextIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from grantscope import folders
from grantscope.functions.json_values import EMPTY_TEXT, NOT_AN_OBJECT
from grantscope.primitives.joins import join_skewed
from grantscope.sources.listings import repartition_by_size
from grantscope.workspace import stage

_PIECE_SCHEMA = pa.schema(
    {
        "path": "string",
        "member": "string",
        "member_no": "int64",
        "position": "int64",
        "text": "string",
    }
).append(pa.field("reason", pa.string()))
_CHUNK_CHARACTERS = 2**20
# A number or literal that ends within this many characters of the end of the buffer may be truncated.
_LOOK_AHEAD = 16
_WHITESPACE_PATTERN = re.compile(r"[ \t\n\r]*")


def read_members(
    listing: DataFrame, root: str, whole: Collection[str], array_keys: Collection[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the parse status of each listed file and the JSON fragments of the valid files.

    The status has the file's ``path`` and the ``reason`` it is not a single JSON object, or null if it is.
    A fragment is the ``text`` of a ``member`` named in ``whole``, or of the element at ``position`` in an
    array named in ``array_keys``. For duplicate keys, the last occurrence is used.
    """
    uri = folders.resolve_arrow_uri(listing.sparkSession, root)

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (file_system, base_path), rows, buffered_chars = (
            fs.FileSystem.from_uri(uri),
            [],
            0,
        )
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with file_system.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as stream:
                for fragment in iter_json_pieces(
                    io.TextIOWrapper(stream, "utf-8", "replace", newline=""),
                    whole,
                    array_keys,
                ):
                    rows.append({"path": path, **fragment})
                    if (
                        buffered_chars := buffered_chars
                        + len(path)
                        + len(fragment.get("text", ""))
                    ) > _CHUNK_CHARACTERS:
                        yield pa.RecordBatch.from_pylist(rows, _PIECE_SCHEMA)
                        rows, buffered_chars = [], 0
        yield pa.RecordBatch.from_pylist(rows, _PIECE_SCHEMA)

    staged = stage(
        repartition_by_size(listing)
        .select("path")
        .mapInArrow(split_files, from_arrow_schema(_PIECE_SCHEMA))
    )
    retained_members = staged.where("member IS NOT NULL AND text IS NULL").select(
        "path", "member_no"
    )
    fragments = join_skewed(
        staged.where("text IS NOT NULL"),
        retained_members,
        ["path", "member_no"],
        "left_semi",
    )
    return staged.where(F.isnull("member")).select("path", "reason"), fragments.select(
        "path", "member", "position", "text"
    )


def iter_json_pieces(
    stream: TextIO,
    whole: Collection[str],
    array_keys: Collection[str],
    max_value_chars: float = math.inf,
) -> Iterator[dict]:
    """Yield a document's fragments, then its retained members if it is valid, and finally its ``reason``.

    An array element or other member longer than ``max_value_chars`` characters makes the document invalid.
    """
    reader = _JsonStreamReader(stream, max_value_chars)
    retained_members = {}
    if reader.is_empty():
        yield {"reason": EMPTY_TEXT}
        return
    try:
        for member_no in reader.entries("{", "}"):
            member = {"member": reader.key(), "member_no": member_no}
            if member["member"] in (*whole, *array_keys):
                retained_members[member["member"]] = member
            if member["member"] in whole:
                yield {**member, "text": reader.value()}
            elif reader.peek() == "[":
                elements = (
                    {**member, "position": index, "text": reader.value()}
                    for index in reader.entries("[", "]")
                )
                yield from (
                    element for element in elements if member["member"] in array_keys
                )
            else:
                retained_members.pop(member["member"], None)
                reader.value()
        reader.expect("")
    except (ValueError, RecursionError):
        yield {"reason": NOT_AN_OBJECT}
    else:
        yield from (*retained_members.values(), {"reason": None})


def _reject_json_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


class _JsonStreamReader:
    """An incremental JSON reader whose buffer is never much larger than the value being read."""

    _decoder = json.JSONDecoder(parse_constant=_reject_json_constant)

    def __init__(self, stream: TextIO, max_value_chars: float) -> None:
        self._stream = stream
        self._longest = max_value_chars
        self._text = ""
        self._at = 0

    def is_empty(self) -> bool:
        return not self._text and not self._read_on()

    def peek(self) -> str:
        """Return the next non-whitespace character without consuming it, or an empty string at EOF."""
        self._at = _WHITESPACE_PATTERN.match(self._text, self._at).end()
        while self._at == len(self._text) and self._read_on():
            self._at = _WHITESPACE_PATTERN.match(self._text).end()
        return self._text[self._at : self._at + 1]

    def expect(self, token: str) -> None:
        if self.peek() != token:
            raise ValueError(f"Expected {token!r}")
        self._at += len(token)

    def entries(self, open_token: str, close_token: str) -> Iterator[int]:
        """Yield the index of each entry in an object or array. The caller must consume the entry."""
        self.expect(open_token)
        index = 0
        while self.peek() != close_token:
            if index:
                self.expect(",")
            yield index
            index += 1
        self.expect(close_token)

    def key(self) -> str:
        if self.peek() != '"':
            raise ValueError("Expected a key")
        name = json.loads(self.value())
        self.expect(":")
        return name

    def value(self) -> str:
        """Consume the next value and return its raw JSON text."""
        self.peek()
        while True:
            try:
                _, end = self._decoder.raw_decode(self._text, self._at)
            except json.JSONDecodeError as error:
                maybe_truncated = error.msg.startswith(
                    "Unterminated"
                ) or error.pos + _LOOK_AHEAD > len(self._text)
                within_limit = len(self._text) - self._at <= self._longest
                if not (maybe_truncated and within_limit and self._read_on()):
                    raise
            else:
                if end - self._at > self._longest:
                    raise ValueError("The value is too long")
                if end + _LOOK_AHEAD <= len(self._text) or not self._read_on():
                    start, self._at = self._at, end
                    return self._text[start:end]

    def _read_on(self) -> bool:
        """Refill the buffer, at least doubling the unread text to limit repeated decoding of a long value."""
        if chunk := self._stream.read(
            max(_CHUNK_CHARACTERS, len(self._text) - self._at)
        ):
            self._text, self._at = self._text[self._at :] + chunk, 0
        return bool(chunk)
