"""Files in shared storage that tasks read and write by themselves."""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem

Result = TypeVar("Result")

_BUFFER_BYTES = 1 << 20


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading at any offset."""
    files, path = _resolve_filesystem(uri)
    return files.open_input_file(path)


def write_file_atomically(uri: str, fill: Callable[[pa.NativeFile], Result]) -> Result:
    """Let ``fill`` write a file that takes its name only once it is whole, so that a task can be lost and retried."""
    files, path = _resolve_filesystem(uri)
    folder = path.rpartition("/")[0]
    draft = f"{folder}/.{uuid4().hex}.draft"
    files.create_dir(folder)
    with files.open_output_stream(
        draft, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        result = fill(stream)
    files.move(draft, path)
    return result


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@"))
