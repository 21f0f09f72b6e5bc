"""Files that tasks open themselves, to seek in them or to stream them."""

from __future__ import annotations

from urllib.parse import quote

from pyarrow.fs import FileSystem


def resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    """The file system and the path within it, for a full address as Hadoop spells it: with a scheme, not escaped."""
    return FileSystem.from_uri(quote(address.replace("s3a://", "s3://", 1), safe=":/@"))
