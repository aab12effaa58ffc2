"""Names of files that tasks write themselves."""

from __future__ import annotations

import uuid


def new_file(folder: str, stem: str, suffix: str) -> str:
    """A name no other attempt of the same task uses.  Only the manifest of a
    finished job says which files count, so a lost task leaves no trace in it."""
    return f"{folder.rstrip('/')}/{stem}-{uuid.uuid4().hex[:12]}{suffix}"
