"""Plain files in the shared folder, opened from tasks (object stores, HDFS or a local path)."""

from __future__ import annotations

import re

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``uri`` and the path inside it."""
    uri = re.sub(r"^s3[an]://", "s3://", uri)
    uri = re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(uri)
