"""Scene archive clients. The download job accepts any implementation of :class:`Archive`."""

import base64
import http.client
import netrc
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

from pyspark.sql import SparkSession

from cropweave.sources import files

CHUNK_BYTES = 2**20


class FetchError(Exception):
    """A failed request. ``status`` is the HTTP error code, or None if the connection failed."""

    def __init__(self, status: int | None, message: str):
        super().__init__(message)
        self.status = status


class Archive(Protocol):
    """A source of scenes. Implementations are sent to executors, so they must be picklable."""

    def fetch(self, path: str, request_no: int) -> Iterator[bytes]:
        """Yield a scene's bytes in chunks. May raise :class:`FetchError` at any point.

        ``request_no`` is the 1-based attempt number for this path, counted across job restarts.
        """


@dataclass(frozen=True)
class FolderArchive:
    """A mirror of the archive in a folder, given as an absolute path or a URI."""

    folder: str

    def fetch(self, path: str, request_no: int) -> Iterator[bytes]:
        location = files.safe_join(self.folder, path)
        if not files.exists(location):
            raise FetchError(http.HTTPStatus.NOT_FOUND.value, "not in the archive")
        with files.open_file(location) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                yield chunk


@dataclass(frozen=True)
class HttpArchive:
    """An archive served over HTTP, with optional basic authentication.

    ``credentials`` is called inside the task and returns a username and password, so secrets can be
    read from the executor's environment and never appear in query plans, tables or logs.
    """

    base_url: str
    credentials: Callable[[], tuple[str, str] | None] | None = field(
        default=None, repr=False
    )
    timeout_seconds: float = 60

    def fetch(self, path: str, request_no: int) -> Iterator[bytes]:
        request = urllib.request.Request(
            f"{self.base_url.rstrip('/')}/{urllib.parse.quote(path)}"
        )
        if self.credentials and (login := self.credentials()):
            token = base64.b64encode(":".join(login).encode()).decode()
            request.add_unredirected_header("Authorization", f"Basic {token}")
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                remaining_bytes = int(response.headers.get("Content-Length", 0))
                while chunk := response.read(CHUNK_BYTES):
                    remaining_bytes -= len(chunk)
                    yield chunk
        except urllib.error.HTTPError as error:
            raise FetchError(error.code, str(error.reason)) from None
        except (OSError, http.client.HTTPException) as error:
            raise FetchError(None, str(error) or type(error).__name__) from None
        if remaining_bytes > 0:
            raise FetchError(None, "connection closed before the end of the file")


def netrc_login(host: str) -> tuple[str, str] | None:
    """Return the username and password for a host from the local ``~/.netrc``, if any."""
    try:
        entry = netrc.netrc().authenticators(host)
    except FileNotFoundError:
        return None
    return (entry[0], entry[2]) if entry else None


def open_archive(spark: SparkSession, location: str) -> Archive:
    """Open an HTTP or folder archive. HTTP credentials come from each executor's ``~/.netrc``."""
    parsed_url = urllib.parse.urlsplit(location)
    if parsed_url.scheme in ("http", "https"):
        return HttpArchive(location, partial(netrc_login, parsed_url.hostname))
    return FolderArchive(files.qualify_path(spark, location))
