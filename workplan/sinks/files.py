"""Atomic file writes from executors to the shared output folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.fs as pafs


def filesystem(uri: str):
    """A pyarrow filesystem and path for ``uri`` (local paths, ``file:``, or any scheme pyarrow knows)."""
    if uri.startswith("file:"):
        uri = "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


@contextmanager
def atomic_output(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """A stream into ``folder/name`` through a temporary name, renamed when all is written.

    A retried task rewrites the same final name, so one complete file remains.
    """
    fs, base = filesystem(folder)
    fs.create_dir(base, recursive=True)
    tmp = f"{base}/.{name}.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(tmp) as out:
        yield out
    fs.move(tmp, f"{base}/{name}")
