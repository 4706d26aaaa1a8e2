"""HTTP client for paginated APIs. This module runs inside Spark tasks."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa

Response = tuple[int | None, str | None]

RESPONSE_SCHEMA = pa.schema(
    {
        "entity": pa.string(),
        "pull_id": pa.int64(),
        "page_skip": pa.int32(),
        "attempt": pa.int32(),
        "fetched_at": pa.timestamp("us", tz="UTC"),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)

# Transient client errors: Request Timeout and Too Many Requests.
RETRYABLE_CLIENT_ERRORS = (408, 429)


def http_get(url: str, timeout: float) -> Response:
    """Return the response status and body, or ``(None, None)`` on a timeout or connection error."""
    request = Request(
        url, headers={"Accept": "application/json", "User-Agent": "tillstone"}
    )
    try:
        try:
            response = urlopen(request, timeout=timeout)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


@dataclass(frozen=True)
class PageClient:
    """Fetches pages with retries. ``connections`` limits concurrent requests across the cluster."""

    timeout_seconds: float = 30
    attempts: int = 3
    first_pause_seconds: float = 1
    connections: int = 8
    get: Callable[[str, float], Response] = http_get

    def fetch(self, url: str, limit: int, skip: int) -> Iterator[dict]:
        """Fetch a page, retrying transient errors with exponential backoff. Yield every attempt."""
        page_url = f"{url}{'&' if '?' in url else '?'}{urlencode({'limit': limit, 'skip': skip})}"
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            status, body = self.get(page_url, self.timeout_seconds)
            now = datetime.now(UTC)
            yield {
                "attempt": attempt,
                "fetched_at": now,
                "http_status": status,
                "body": body,
            }
            if not _is_retryable(status, body):
                return

    def fetch_all(
        self, batches: Iterator[pa.RecordBatch], limit: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield a response batch per row of ``entity``, ``pull_id``, ``url`` and ``page_skip``."""
        for batch in batches:
            for request in batch.to_pylist():
                attempts = self.fetch(request["url"], limit, request["page_skip"])
                yield pa.RecordBatch.from_pylist(
                    [request | attempt for attempt in attempts], RESPONSE_SCHEMA
                )


def _is_retryable(status: int | None, body: str | None) -> bool:
    if status != 200:
        return status is None or status >= 500 or status in RETRYABLE_CLIENT_ERRORS
    try:
        return not isinstance(json.loads(body or ""), dict)
    except ValueError:
        return True
