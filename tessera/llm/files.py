"""Binary files in the folder that all executors share."""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote, urlsplit

from pyarrow import fs


def write_file(folder: str, name: str, parts) -> str:
    """Write ``parts`` to a file of ``folder`` that appears whole or not at all.

    A task that runs again replaces the file by an equal one.
    """
    store, path = fs.FileSystem.from_uri(_uri(folder))
    store.create_dir(path, recursive=True)
    begun = f"{path}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(begun, compression=None) as out:
        for part in parts:
            out.write(part)
    store.move(begun, f"{path}/{name}")
    return f"{folder}/{name}"


def local_path(uri: str) -> str | None:
    """The path of a file in a mounted folder, which can be memory-mapped."""
    parts = urlsplit(_uri(uri))
    return unquote(parts.path) if parts.scheme == "file" else None


def read_file(uri: str) -> bytes:
    """The bytes of a file as they are, also where its name says that they are compressed."""
    store, path = fs.FileSystem.from_uri(_uri(uri))
    with store.open_input_stream(path, compression=None) as file:
        return file.read()


def _uri(folder: str) -> str:
    if "://" in folder:
        return folder
    return f"file://{os.path.abspath(folder.removeprefix('file:'))}"
