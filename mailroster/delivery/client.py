"""Per-task mailing service client: authentication, rate limiting, retries and upserts."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any, NamedTuple

from mailroster.config import InvalidSettings
from mailroster.delivery.transport import Reply, Transport
from mailroster.functions.replies import NOT_FOUND, UNAUTHORIZED

LOGIN_PATH = "/login"


class LoginFailed(RuntimeError):
    """Raised when login returns no token. The response body is omitted because it may echo the credentials."""

    def __init__(self, reply: Reply) -> None:
        super().__init__(f"login failed with status {reply.status}")
        self.reply = Reply(
            UNAUTHORIZED if reply.ok else reply.status,
            "login failed",
            reply.retry_after,
        )


@dataclass(frozen=True, repr=False)
class Credentials:
    """Mailing service credentials. They never appear in columns, query plans or messages."""

    client_id: str
    login: str
    password: str

    def __post_init__(self) -> None:
        blank_fields = [
            name for name, value in vars(self).items() if not (value or "").strip()
        ]
        if blank_fields:
            raise InvalidSettings(
                f"credentials must not be blank: {', '.join(blank_fields)}"
            )


@dataclass(frozen=True)
class Endpoint:
    """Connection, rate limit and retry settings for the mailing service.

    Attributes:
        connect: Transport factory, called once per task.
        credentials: Exchanged for a bearer token at login.
        connections: Number of tasks that send requests concurrently.
        requests_per_second: Optional rate limit across all connections.
        attempts: Maximum attempts per receiver. Only transient failures are retried.
        backoff_seconds: Delay before the first retry. It doubles with each further retry, and
            the wait is never shorter than the service's ``Retry-After``.
        wave_size: Approximate number of receivers sent between progress checkpoints.
    """

    connect: Callable[[], Transport]
    credentials: Credentials = field(repr=False)
    connections: int = 8
    requests_per_second: float | None = None
    attempts: int = 4
    backoff_seconds: float = 1.0
    wave_size: int = 1_000_000

    def __post_init__(self) -> None:
        rate = self.requests_per_second
        if min(self.connections, self.attempts, self.wave_size) < 1 or (
            rate is not None and rate <= 0
        ):
            raise InvalidSettings(
                "connections, attempts, wave_size and requests_per_second must be positive"
            )


class UpsertResult(NamedTuple):
    """The action ('insert' or 'update') and its response, or 'none' and the response that prevented the write."""

    action: str
    reply: Reply


class ServiceClient:
    """Mailing service client that uses a single transport and records every API call."""

    def __init__(self, endpoint: Endpoint) -> None:
        self._endpoint = endpoint
        self._transport = endpoint.connect()
        self._token: str | None = None
        self._refusal: Reply | None = None
        self._next_call_at = 0.0
        self._calls: list[dict[str, Any]] = []

    def close(self) -> None:
        self._transport.close()

    def take_calls(self) -> list[dict[str, Any]]:
        """Return the recorded calls and clear the buffer."""
        calls, self._calls = self._calls, []
        return calls

    def check_login(self) -> None:
        """Raise ``LoginFailed`` unless the service accepts the credentials within the allowed attempts."""
        reply = self._with_retries(lambda: UpsertResult("none", self._log_in())).reply
        if not reply.ok:
            raise LoginFailed(reply)

    def look_up(self, request: Mapping[str, Any]) -> UpsertResult:
        """Return the action required for the receiver and the lookup response, without writing anything."""
        return self._with_retries(lambda: self._look_up_once(request))

    def upsert(self, request: Mapping[str, Any]) -> UpsertResult:
        """Insert or update one receiver.

        Every attempt starts with a lookup, because an insert may have succeeded even if its response was lost.
        """
        return self._with_retries(lambda: self._upsert_once(request))

    def _look_up_once(self, request: Mapping[str, Any]) -> UpsertResult:
        reply = self._authorized(
            "lookup", "GET", request["receiver_path"], None, request
        )
        if reply.status == NOT_FOUND or (reply.ok and not reply.body):
            return UpsertResult("insert", reply)
        return UpsertResult("update" if reply.ok else "none", reply)

    def _upsert_once(self, request: Mapping[str, Any]) -> UpsertResult:
        action, reply = self._look_up_once(request)
        if action == "insert":
            reply = self._authorized(
                action, "POST", request["group_path"], request["payload"], request
            )
        elif action == "update":
            reply = self._authorized(
                action, "PUT", request["receiver_path"], request["payload"], request
            )
        return UpsertResult(action, reply)

    def _with_retries(self, operation: Callable[[], UpsertResult]) -> UpsertResult:
        backoff = self._endpoint.backoff_seconds
        for attempts_left in reversed(range(self._endpoint.attempts)):
            try:
                result = operation()
            except LoginFailed as error:
                result = UpsertResult("none", error.reply)
            if not attempts_left or self._refusal or not result.reply.passing_fault:
                break
            time.sleep(max(backoff, result.reply.retry_after))
            backoff *= 2
        return result

    def _authorized(
        self,
        kind: str,
        method: str,
        path: str,
        body: str | None,
        request: Mapping[str, Any],
    ) -> Reply:
        """Send a request with the bearer token. If a cached token is rejected, refresh it and retry once."""
        needs_login = self._token is None
        if needs_login:
            self._log_in()
        headers = {
            **dict(request.get("headers") or ()),
            "Authorization": f"Bearer {self._token}",
        }
        reply = self._call(kind, method, path, body, headers)
        if reply.status == UNAUTHORIZED and not needs_login:
            self._token = None
            return self._authorized(kind, method, path, body, request)
        return reply

    def _log_in(self) -> Reply:
        # Don't retry rejected credentials, as that could lock the account.
        payload = json.dumps(vars(self._endpoint.credentials))
        reply = self._refusal or self._call("login", "POST", LOGIN_PATH, payload, {})
        self._token = _parse_token(reply)
        if self._token:
            return reply
        if reply.status == UNAUTHORIZED or not reply.passing_fault:
            self._refusal = reply
        raise LoginFailed(reply)

    def _call(
        self,
        kind: str,
        method: str,
        path: str,
        body: str | None,
        headers: Mapping[str, str],
    ) -> Reply:
        self._keep_pace()
        sent_at = datetime.now(UTC).replace(tzinfo=None)
        start_time = time.perf_counter()
        try:
            reply = self._transport.request(method, path, body, headers)
        except OSError:
            reply = Reply(None)
        if self._token and reply.body:
            reply = reply._replace(body=reply.body.replace(self._token, "[token]"))
        self._calls.append(
            {
                "call_kind": kind,
                "sent_at": sent_at,
                "http_status": reply.status,
                "body": None if kind == "login" else reply.body,
                "elapsed_ms": (time.perf_counter() - start_time) * 1000,
            }
        )
        return reply

    def _keep_pace(self) -> None:
        """Throttle requests to this connection's share of the rate limit."""
        if self._endpoint.requests_per_second:
            time.sleep(max(0.0, self._next_call_at - time.monotonic()))
            self._next_call_at = (
                time.monotonic()
                + self._endpoint.connections / self._endpoint.requests_per_second
            )


def _parse_token(reply: Reply) -> str | None:
    """Parse the bearer token, which a successful login returns as a JSON string."""
    try:
        token = json.loads(reply.body or "") if reply.ok else None
    except ValueError:
        return None
    return token if isinstance(token, str) and token else None
