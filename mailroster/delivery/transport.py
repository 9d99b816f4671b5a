"""HTTP transport for the mailing service."""

from __future__ import annotations

import http.client
import time
from collections.abc import Mapping
from email.utils import mktime_tz, parsedate_tz
from typing import NamedTuple, Protocol
from urllib.parse import urlsplit

from mailroster.config import InvalidSettings
from mailroster.functions.replies import FIRST_SERVER_ERROR, RETRYABLE_CLIENT_ERRORS


class Reply(NamedTuple):
    """An HTTP response. ``status`` is ``None`` if no response was received; ``retry_after`` is in seconds."""

    status: int | None
    body: str | None = None
    retry_after: float = 0.0

    @property
    def ok(self) -> bool:
        return self.status is not None and 200 <= self.status <= 299

    @property
    def passing_fault(self) -> bool:
        return (
            self.status is None
            or self.status in RETRYABLE_CLIENT_ERRORS
            or self.status >= FIRST_SERVER_ERROR
        )


class Transport(Protocol):
    """A single connection to the service. ``request`` raises ``OSError`` if no response is received."""

    def request(
        self, method: str, path: str, body: str | None, headers: Mapping[str, str]
    ) -> Reply: ...

    def close(self) -> None: ...


class HttpTransport:
    """Sends JSON requests to paths under ``base_url`` over a single keep-alive HTTP or HTTPS connection."""

    def __init__(self, base_url: str, timeout_seconds: float = 30.0) -> None:
        url = urlsplit(base_url)
        connection_classes = {
            "https": http.client.HTTPSConnection,
            "http": http.client.HTTPConnection,
        }
        if url.scheme not in connection_classes or not url.hostname:
            raise InvalidSettings(
                "the service URL must start with https:// or http:// and name a host"
            )
        self._connection = connection_classes[url.scheme](
            url.hostname, url.port, timeout=timeout_seconds
        )
        self._prefix = url.path.rstrip("/")

    def request(
        self, method: str, path: str, body: str | None, headers: Mapping[str, str]
    ) -> Reply:
        headers = {"Content-Type": "application/json; charset=UTF-8", **headers}
        try:
            self._connection.request(
                method, self._prefix + path, body and body.encode(), headers
            )
            response = self._connection.getresponse()
            text = response.read().decode(errors="replace")
        except (OSError, http.client.HTTPException) as error:
            # Close the connection so that the next request reconnects.
            self.close()
            raise ConnectionError(f"no answer to {method}") from error
        return Reply(
            response.status,
            text,
            _parse_retry_after(response.getheader("Retry-After", "")),
        )

    def close(self) -> None:
        self._connection.close()


def _parse_retry_after(retry_after: str) -> float:
    """Parse a ``Retry-After`` header (seconds or an HTTP date) into a delay in seconds."""
    if retry_after.isdecimal():
        return float(retry_after)
    retry_at = parsedate_tz(retry_after)
    return max(0.0, mktime_tz(retry_at) - time.time()) if retry_at else 0.0
