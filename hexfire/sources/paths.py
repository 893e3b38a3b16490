"""Files that Python tasks open themselves, in local folders or in stores that Arrow knows."""

from __future__ import annotations

import re

import pyarrow.fs as pafs


def open_store(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI and the path within it.

    Spark's names for S3 (``s3a``, ``s3n``) mean the same store as ``s3``.
    """
    if "://" not in path and not path.startswith("file:"):
        return pafs.LocalFileSystem(), path
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), re.sub("^file:(//(?=/))?", "", path)
    return pafs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))
