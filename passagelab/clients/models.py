"""Select an embedding model by provider and name."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa

from passagelab.clients.endpoint import JsonEndpoint
from passagelab.clients.sentence_model import SentenceModel
from passagelab.functions.matrices import normalize_rows
from passagelab.operators.calls import RetryPolicy
from passagelab.operators.embedding import Model, ModelEmbedder, hashed_counts

# Given a model name and its dimension, a provider returns the function that loads it on an executor.
Provider = Callable[[str, int], Callable[[], Model]]

UNIT_HASHED = "unit-hashed"


class UnknownModelError(LookupError):
    """Raised when a provider or model name cannot be resolved."""


def unit_hashed_vectors(texts: list[str], dimension: int) -> np.ndarray:
    """Embed texts as L2-normalized hashed token counts. No model weights are required."""
    return normalize_rows(hashed_counts(pa.array(texts, pa.string()), dimension))


class HostedModel:
    """Client for a hosted embeddings endpoint."""

    def __init__(
        self, url: str, model: str, retries: RetryPolicy = RetryPolicy()
    ) -> None:
        self._endpoint = JsonEndpoint(url)
        self._model = model
        self._retries = retries

    def __call__(self, texts: list[str]) -> list[list[float]]:
        result = self._retries.run(
            self._endpoint.post, {"model": self._model, "input": texts}
        )
        if result.error_text:
            raise ConnectionError(
                f"{self._model} failed {result.n_calls} times: {result.error_text}"
            )
        return [
            item["embedding"]
            for item in sorted(result.value["data"], key=lambda item: item["index"])
        ]


def split_hosted_name(name: str) -> tuple[str, str]:
    """Parse ``<model>@<url>`` into ``(url, model)``."""
    model, _, url = name.partition("@")
    if not url:
        raise UnknownModelError(f"A hosted model is named <model>@<url>, not {name!r}")
    return url, model


def _builtin_provider(name: str, dimension: int) -> Callable[[], Model]:
    if name != UNIT_HASHED:
        raise UnknownModelError(
            f"The only built-in model is {UNIT_HASHED!r}, not {name!r}"
        )
    return lambda: partial(unit_hashed_vectors, dimension=dimension)


PROVIDERS: Mapping[str, Provider] = {
    "builtin": _builtin_provider,
    "onnx": lambda name, _: partial(SentenceModel, name),
    "hosted": lambda name, _: partial(HostedModel, *split_hosted_name(name)),
}


def select_model(
    provider: str,
    name: str,
    dimension: int,
    providers: Mapping[str, Provider] = PROVIDERS,
) -> ModelEmbedder:
    """Return the embedder for a model. Pass ``{**PROVIDERS, "mine": ...}`` to add a custom provider."""
    if provider not in providers:
        raise UnknownModelError(
            f"Unknown provider {provider!r}; choose from {sorted(providers)}"
        )
    return ModelEmbedder(
        f"{provider}:{name}", dimension, providers[provider](name, dimension)
    )


def parse_model(model_spec: str) -> ModelEmbedder:
    """Build an embedder from a ``<provider>:<dimension>:<name>`` spec, such as ``onnx:384:/models/encoder``."""
    match model_spec.split(":", 2):
        case [provider, dimension, name] if dimension.isdigit():
            return select_model(provider, name, int(dimension))
    raise UnknownModelError(
        f"A model is given as <provider>:<dimension>:<name>, not {model_spec!r}"
    )
