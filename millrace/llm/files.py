"""Files that tasks write and read in a folder all executors share."""

from __future__ import annotations

import re

from pyarrow import fs


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or an address."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "/", path))
