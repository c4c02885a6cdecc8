"""Chat model clients for LLM-as-a-judge evaluation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Protocol

from passagelab.clients.endpoint import (
    HTTP_TOO_MANY_REQUESTS,
    JsonEndpoint,
    ThrottledError,
)

HTTP_OK = 200


@dataclass(frozen=True)
class ChatRequest:
    """A single-prompt request. ``metadata`` holds the template values and any passthrough columns."""

    prompt: str
    metadata: Mapping[str, Any]


class ChatClient(Protocol):
    """Interface for sending prompts to a chat model."""

    def complete(self, request: ChatRequest) -> str | None:
        """Return the model's reply. None, or any exception other than ``ThrottledError``, counts as a failed call."""

    def close(self) -> None:
        """Release the connection."""


class HostedChatClient:
    """Client for a hosted chat completions endpoint."""

    def __init__(self, url: str, model: str) -> None:
        self._endpoint = JsonEndpoint(url)
        self._model = model

    def complete(self, request: ChatRequest) -> str | None:
        """Request a completion at temperature 0 and return the content of the first choice."""
        message = {"role": "user", "content": request.prompt}
        response = self._endpoint.post(
            {"model": self._model, "messages": [message], "temperature": 0}
        )
        return response["choices"][0]["message"]["content"]

    def close(self) -> None:
        """No-op: each call closes its own connection."""


class RecordedChatClient:
    """Client that replays a call log, consuming one of the context's ``recorded`` replies per call."""

    def complete(self, request: ChatRequest) -> str | None:
        """Return the next recorded reply, or raise the recorded failure."""
        if not request.metadata["recorded"]:
            raise ConnectionError("no recorded reply is left")
        call = request.metadata["recorded"].pop(0)
        if call["http_status"] is None:
            raise TimeoutError("the model did not answer")
        if call["http_status"] == HTTP_TOO_MANY_REQUESTS:
            raise ThrottledError()
        if call["http_status"] != HTTP_OK:
            raise ConnectionError(f"HTTP status {call['http_status']}")
        return call["reply"]

    def close(self) -> None:
        """No-op: there are no resources to release."""
