"""Files that tasks write and read themselves, in any store pyarrow knows."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if re.match("file:/+", uri):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def save_whole(store: fs.FileSystem, path: str, content: bytes) -> None:
    """Writes a file under a draft name and renames it, so that readers find
    all of it or nothing."""
    draft = f"{path}.{uuid.uuid4().hex[:12]}.draft"
    with store.open_output_stream(draft) as out:
        out.write(content)
    store.move(draft, path)
