"""Files of tasks in folders that all executors share, on any file system that pyarrow reaches."""

from __future__ import annotations

import re

from pyarrow import fs


def opened_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder`` and its path there."""
    if "://" in folder or folder.startswith("file:"):
        return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))
    return fs.LocalFileSystem(), folder


def create_folder(folder: str) -> None:
    system, path = opened_folder(folder)
    system.create_dir(path, recursive=True)


def read_file(folder: str, name: str) -> bytes:
    system, path = opened_folder(folder)
    with system.open_input_file(f"{path}/{name}") as file:
        return file.read()


def write_file(folder: str, name: str, content: bytes) -> None:
    system, path = opened_folder(folder)
    with system.open_output_stream(f"{path}/{name}") as file:
        file.write(content)
