"""Reaching shared storage from inside a task."""

import pyarrow.fs


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Hadoop writes local URIs with one slash and without escapes, and calls S3 `s3a`."""
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
