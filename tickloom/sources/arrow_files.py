"""PyArrow access to Spark paths from Python processes with no JVM, such as data source workers."""

from collections.abc import Callable
from urllib.parse import urlsplit

from pyarrow import fs

# Resolves a location to (filesystem, path). Must be picklable, as it is sent to the executors.
FilesystemResolver = Callable[[str], tuple[fs.FileSystem, str]]

# Maps Hadoop URI schemes to their Arrow equivalents.
_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


def to_arrow_uri(location: str) -> str:
    """Convert a Hadoop URI to its Arrow equivalent. DBFS URIs map to the local mount."""
    parts = urlsplit(location)
    if parts.scheme == "dbfs":
        return f"/dbfs{parts.path}"
    if parts.scheme in _SCHEMES:
        host = parts.netloc.replace(".blob.core.", ".dfs.core.")
        return parts._replace(scheme=_SCHEMES[parts.scheme], netloc=host).geturl()
    return location


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return a location's Arrow filesystem and path, using credentials from the environment."""
    return fs.FileSystem.from_uri(to_arrow_uri(location))
