"""Storage backends for published JSON documents: a folder, or an object store with server-side encryption.

Stores are serialized to the executors, so they hold only settings and connect lazily.
"""

import hashlib
import importlib
import importlib.util
import io
import posixpath
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import urlparse

from pyarrow import fs
from pyspark.sql import SparkSession

from grantscope import folders

STAGING_FOLDER = "_staging"
CONTENT_TYPE = "application/json"
ENCRYPTION = "AES256"


class EncryptionError(OSError):
    """Raised when encryption is required but the store does not confirm it."""


@dataclass(frozen=True)
class FolderStore:
    """A folder on an Arrow file system (local, HDFS, S3, GCS). None of these can request encryption."""

    uri: str

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.uri)

    def put(self, path: str, blocks: Iterable[bytes], attempt: int = 0) -> bool:
        """Write to a staging file and move it to the target, so that readers never see a partial document."""
        file_system, base_path = self._opened
        target_path = _join_path(base_path, path)
        # Concurrent task attempts get separate staging files; a restarted job reuses its previous ones.
        staging_path = f"{base_path}/{STAGING_FOLDER}/{hashlib.sha256(path.encode()).hexdigest()}-{attempt}"
        for file_path in (staging_path, target_path):
            file_system.create_dir(posixpath.dirname(file_path))
        try:
            with file_system.open_output_stream(
                staging_path, None, metadata={"Content-Type": CONTENT_TYPE}
            ) as stream:
                for block in blocks:
                    stream.write(block)
            file_system.move(staging_path, target_path)
        except Exception:
            with suppress(OSError):
                file_system.delete_file(staging_path)
            raise
        return False

    def open(self, path: str) -> BinaryIO | None:
        """Open the document as a seekable binary file, or return None if it does not exist."""
        file_system, base_path = self._opened
        file_path = _join_path(base_path, path)
        return (
            file_system.open_input_file(file_path)
            if file_system.get_file_info(file_path).is_file
            else None
        )


@dataclass(frozen=True)
class ObjectStore:
    """An object store accessed through the S3-compatible client (e.g. ``boto3``) that ``connect`` returns.

    Paths are relative to ``prefix``, which is a bucket and key prefix. If it is empty, each path starts with
    its own bucket. Uploads are atomic, so they go directly to the final key. This avoids a move that could
    drop the content type and encryption metadata.
    """

    connect: Callable[[], Any]
    prefix: str = ""
    require_encryption: bool = False
    part_bytes: int = 2**25

    @cached_property
    def _client(self) -> Any:
        return self.connect()

    def _address(self, path: str) -> dict[str, str]:
        bucket, _, key = (
            _join_path(self.prefix.strip("/"), path).lstrip("/").partition("/")
        )
        return {"Bucket": bucket, "Key": key}

    def put(self, path: str, blocks: Iterable[bytes], attempt: int = 0) -> bool:
        """Upload a document, using multipart upload if it is large, and return whether encryption was confirmed."""
        address = self._address(path)
        extra_args = {"ContentType": CONTENT_TYPE, "ServerSideEncryption": ENCRYPTION}
        parts = _iter_upload_parts(blocks, self.part_bytes)
        if len(first_part := next(parts)) < self.part_bytes:
            return self._confirms(
                self._client.put_object(**address, **extra_args, Body=first_part), path
            )
        response = self._client.create_multipart_upload(**address, **extra_args)
        upload_args = {**address, "UploadId": response["UploadId"]}
        uploaded_parts = []
        try:
            encryption_confirmed = self._confirms(response, path)
            for part_number, part in enumerate(
                chain([first_part], filter(None, parts)), 1
            ):
                etag = self._client.upload_part(
                    **upload_args, PartNumber=part_number, Body=part
                )["ETag"]
                uploaded_parts.append({"PartNumber": part_number, "ETag": etag})
            self._client.complete_multipart_upload(
                **upload_args, MultipartUpload={"Parts": uploaded_parts}
            )
        except Exception:
            self._client.abort_multipart_upload(**upload_args)
            raise
        return encryption_confirmed

    def open(self, path: str) -> BinaryIO | None:
        """Open the document as a seekable binary file, or return None if it does not exist."""
        address = self._address(path)
        response = self._client.list_objects_v2(
            Bucket=address["Bucket"], Prefix=address["Key"], MaxKeys=1
        )
        sizes = [
            entry["Size"]
            for entry in response.get("Contents", [])
            if entry["Key"] == address["Key"]
        ]
        return (
            _RangeReader(partial(self._client.get_object, **address), *sizes)
            if sizes
            else None
        )

    def _confirms(self, response: dict, path: str) -> bool:
        encryption_confirmed = response.get("ServerSideEncryption") == ENCRYPTION
        if self.require_encryption and not encryption_confirmed:
            raise EncryptionError(f"The store did not confirm {ENCRYPTION} for {path}")
        return encryption_confirmed


Store = FolderStore | ObjectStore


def resolve_store(
    spark: SparkSession, root: str | Store, require_encryption: bool = False
) -> Store:
    """Resolve a folder or URI to a store, using ``boto3`` for S3 if it is installed.

    With a bare ``s3://`` root, each document's bucket is taken from its path.
    """
    if isinstance(root, Store):
        return root
    uri = urlparse(root)
    get_conf = partial(folders.hadoop_setting, spark)
    if uri.scheme in folders.S3_SCHEMES and importlib.util.find_spec("boto3"):
        endpoint = get_conf("fs.s3a.endpoint") or None
        endpoint = (
            f"https://{endpoint}" if endpoint and "://" not in endpoint else endpoint
        )
        connect = partial(
            _create_s3_client,
            region_name=get_conf("fs.s3a.endpoint.region") or None,
            endpoint_url=endpoint,
        )
        return ObjectStore(connect, uri.netloc + uri.path, require_encryption)
    if require_encryption:
        raise EncryptionError(
            f"Documents in {root} cannot be marked as encrypted; that needs S3 and boto3"
        )
    return FolderStore(folders.resolve_arrow_uri(spark, root))


def _create_s3_client(**settings: str | None) -> Any:
    return importlib.import_module("boto3").client("s3", **settings)


def _join_path(base_path: str, path: str) -> str:
    if ".." in path.split("/"):
        raise ValueError(f"The document path {path!r} leads out of its folder")
    return f"{base_path}/{path}"


def _iter_upload_parts(blocks: Iterable[bytes], part_bytes: int) -> Iterator[bytes]:
    """Yield parts of at least ``part_bytes`` bytes, followed by the remainder, which may be empty."""
    part = bytearray()
    for block in blocks:
        part += block
        if len(part) >= part_bytes:
            yield bytes(part)
            part.clear()
    yield bytes(part)


class _RangeReader(io.RawIOBase):
    """A file-like reader for a stored object that issues one range request per read."""

    def __init__(self, get_object: Callable[..., dict], size: int) -> None:
        self._get = get_object
        self._size = size
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = offset + (0, self._position, self._size)[whence]
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        stop = min(self._position + len(buffer), self._size)
        data = (
            self._get(Range=f"bytes={self._position}-{stop - 1}")["Body"].read()
            if self._position < stop
            else b""
        )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)
