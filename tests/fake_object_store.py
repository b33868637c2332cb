"""A fake S3 client backed by a local directory. Implements only the calls used for publishing and needs no server."""

import io
import json
import sys
import uuid
from dataclasses import dataclass
from pathlib import Path

from pyspark import cloudpickle

# Pickle this module by value because Python workers cannot import the tests package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class FakeClient:
    """Fake S3 client that stores object bodies under ``objects`` and their headers under ``headers``.

    If ``encrypts`` is false, the ``ServerSideEncryption`` header is dropped.
    """

    root: Path
    encrypts: bool = True
    fails_on: str = "\0"

    def __post_init__(self):
        self.uploads = {}

    def headers(self):
        files = (file for file in (self.root / "headers").rglob("*") if file.is_file())
        return {
            str(file.relative_to(self.root / "headers")): json.loads(file.read_text())
            for file in files
        }

    def _accepted(self, headers):
        return {
            name: value
            for name, value in headers.items()
            if self.encrypts or name != "ServerSideEncryption"
        }

    def put_object(self, Bucket, Key, Body, **headers):
        if self.fails_on in Key:
            raise OSError("refused on purpose")
        for subdir, content in (
            ("objects", Body),
            ("headers", json.dumps(self._accepted(headers)).encode()),
        ):
            (self.root / subdir / Bucket / Key).parent.mkdir(
                parents=True, exist_ok=True
            )
            (self.root / subdir / Bucket / Key).write_bytes(content)
        return self._accepted(headers)

    def create_multipart_upload(self, Bucket, Key, **headers):
        self.uploads[upload_id := uuid.uuid4().hex] = headers, {}
        return {"UploadId": upload_id, **self._accepted(headers)}

    def upload_part(self, Bucket, Key, UploadId, PartNumber, Body):
        self.uploads[UploadId][1][PartNumber, etag := uuid.uuid4().hex] = Body
        return {"ETag": etag}

    def complete_multipart_upload(self, Bucket, Key, UploadId, MultipartUpload):
        headers, parts = self.uploads[UploadId]
        body = b"".join(
            parts[part["PartNumber"], part["ETag"]] for part in MultipartUpload["Parts"]
        )
        self.put_object(Bucket, Key, body, **headers)
        del self.uploads[UploadId]

    def abort_multipart_upload(self, Bucket, Key, UploadId):
        del self.uploads[UploadId]

    def list_objects_v2(self, Bucket, Prefix, MaxKeys):
        bucket = self.root / "objects" / Bucket
        sizes = {
            str(file.relative_to(bucket)): file.stat().st_size
            for file in bucket.rglob("*")
            if file.is_file()
        }
        matches = [
            {"Key": key, "Size": sizes[key]}
            for key in sorted(sizes)
            if key.startswith(Prefix)
        ]
        return {"Contents": matches[:MaxKeys]} if matches else {}

    def get_object(self, Bucket, Key, Range):
        start, end = map(int, Range.removeprefix("bytes=").split("-"))
        return {
            "Body": io.BytesIO(
                (self.root / "objects" / Bucket / Key).read_bytes()[start : end + 1]
            )
        }
