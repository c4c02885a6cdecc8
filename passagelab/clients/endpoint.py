"""JSON-over-HTTP client for hosted models."""

from __future__ import annotations

import json
import os
import urllib.error
import urllib.request
from typing import Any

# Set on the executors. The API key is never passed as a job argument, so it stays out of query plans and logs.
API_KEY_VARIABLE = "PASSAGELAB_API_KEY"

HTTP_TOO_MANY_REQUESTS = 429
# Retry delay for throttled responses without a usable Retry-After header.
_DEFAULT_WAIT_MS = 2000


class ThrottledError(ConnectionError):
    """Raised when the service's rate limit is exceeded. Wait at least ``wait_ms`` before retrying."""

    def __init__(self, wait_ms: int = _DEFAULT_WAIT_MS) -> None:
        super().__init__(f"HTTP status {HTTP_TOO_MANY_REQUESTS}")
        self.wait_ms = wait_ms


class JsonEndpoint:
    """HTTP client that posts JSON with a bearer token from the environment of the process that creates it."""

    def __init__(self, url: str, timeout_seconds: float = 60.0) -> None:
        if not os.environ.get(API_KEY_VARIABLE):
            raise RuntimeError(
                f"Set {API_KEY_VARIABLE} in the environment of the executors"
            )
        self.url = url
        self.timeout_seconds = timeout_seconds

    def post(self, payload: dict[str, Any]) -> dict[str, Any]:
        """POST the payload and return the parsed JSON response. Raise on an HTTP error status."""
        request = urllib.request.Request(
            self.url, json.dumps(payload).encode(), {"Content-Type": "application/json"}
        )
        request.add_unredirected_header(
            "Authorization", f"Bearer {os.environ[API_KEY_VARIABLE]}"
        )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return json.load(response)
        except urllib.error.HTTPError as error:
            if error.code != HTTP_TOO_MANY_REQUESTS:
                raise
            retry_after = error.headers.get("Retry-After", "").strip()
            raise ThrottledError(
                1000 * int(retry_after) if retry_after.isdecimal() else _DEFAULT_WAIT_MS
            ) from error
