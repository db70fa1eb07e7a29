"""Files of any store that the cluster shares, opened from Python code inside tasks."""

from __future__ import annotations

import re
from urllib.parse import quote, urlsplit

from pyarrow import fs

# Kinds of paths that can be opened.
SCHEMES = {"", "file", "s3", "s3a", "s3n", "gs", "hdfs", "viewfs", "abfs", "abfss"}


def is_local(path: str) -> bool:
    """Whether a path lies in a mounted folder, so that it can be mapped into memory."""
    return urlsplit(path).scheme in ("", "file")


def local_path(path: str) -> str:
    """A mounted path without its scheme."""
    return re.sub("^file:(//(?=/))?", "", path)


def store_of(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that a path's scheme names, and the path inside it."""
    if is_local(path):
        return fs.LocalFileSystem(), local_path(path)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@%"))
