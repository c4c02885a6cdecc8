"""Tests for hosted and local model clients. The API key, URL and responses are fake; no connection is opened."""

import io
import json
import urllib.error
import urllib.request
from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from passagelab.clients.chat import ChatRequest, HostedChatClient
from passagelab.clients.endpoint import API_KEY_VARIABLE, ThrottledError
from passagelab.clients.models import (
    PROVIDERS,
    UnknownModelError,
    parse_model,
    select_model,
)
from passagelab.clients.sentence_model import SentenceModel, execution_providers
from passagelab.functions.matrices import normalize_rows
from passagelab.queries.embedding import SENTENCE_MODEL_CONF_KEY, embed_sentence_model
from tests.support import rows_of, settings

URL = "https://models.invalid/v1"
VOCABULARY = ["[UNK]", "[CLS]", "red", "fox", "den"]
TOKEN_STATES = (
    np.random.default_rng(0).normal(size=(len(VOCABULARY), 3)).astype(np.float32)
)


@pytest.fixture
def hosted(monkeypatch):
    """Stub ``urlopen`` to return ``hosted.answer`` and record the latest request in ``hosted.request``."""
    service = SimpleNamespace()

    def fake_urlopen(request, timeout):
        service.request = request
        return io.BytesIO(json.dumps(service.answer).encode())

    monkeypatch.setenv(API_KEY_VARIABLE, "made-up-key")
    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    return service


def message(*fields) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    def encode_field(number, value) -> bytes:
        if isinstance(value, int):
            return encode_varint(number << 3) + encode_varint(value)
        return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value

    return b"".join(encode_field(*pair) for pair in fields)


@pytest.fixture
def model_folder(tmp_path) -> str:
    """Write a tokenizer and an ONNX encoder that looks up hidden states in ``TOKEN_STATES``; return their directory."""

    def encode_value_info(name: bytes, element_type: int, *dimensions) -> bytes:
        shape = message(
            *((1, message((1 if isinstance(d, int) else 2, d))) for d in dimensions)
        )
        return message(
            (1, name), (2, message((1, message((1, element_type), (2, shape)))))
        )

    float32, int64 = 1, 7
    graph = message(
        (
            1,
            message(
                (1, b"states"),
                (1, b"input_ids"),
                (2, b"last_hidden_state"),
                (4, b"Gather"),
            ),
        ),
        (2, b"encoder"),
        (
            5,
            message(
                *((1, n) for n in TOKEN_STATES.shape),
                (2, float32),
                (8, b"states"),
                (9, TOKEN_STATES.tobytes()),
            ),
        ),
        (11, encode_value_info(b"input_ids", int64, b"batch", b"tokens")),
        (11, encode_value_info(b"attention_mask", int64, b"batch", b"tokens")),
        (12, encode_value_info(b"last_hidden_state", float32, b"batch", b"tokens", 3)),
    )
    (tmp_path / "model.onnx").write_bytes(
        message((1, 8), (7, graph), (8, message((2, 13))))
    )
    tokenizer = Tokenizer(
        models.WordLevel(
            {word: n for n, word in enumerate(VOCABULARY)}, unk_token="[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        single="[CLS] $A", special_tokens=[("[CLS]", 1)]
    )
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    return str(tmp_path)


def test_sentence_model_pools_across_windows_and_ignores_padding(model_folder):
    vectors = SentenceModel(model_folder, window_tokens=4, windows_per_run=2)(
        ["red fox", "red " * 9 + "den", ""]
    )
    token_counts = np.array([[0, 1, 1, 1, 0], [0, 4, 9, 0, 1], [0, 1, 0, 0, 0]])
    assert vectors == pytest.approx(
        normalize_rows(token_counts @ TOKEN_STATES), abs=1e-6
    )


def test_sentence_model_is_selected_by_session_config(spark, awkward_dir, model_folder):
    with settings(spark, {SENTENCE_MODEL_CONF_KEY: f"onnx:3:{model_folder}"}):
        texts, vectors, model_names = zip(
            *rows_of(
                embed_sentence_model(spark, awkward_dir), "text", "embedding", "model"
            )
        )
    assert set(model_names) == {f"onnx:{model_folder}"}
    assert np.array(vectors) == pytest.approx(
        SentenceModel(model_folder)(list(texts)), abs=1e-5
    )


def test_embedding_raises_when_no_model_is_configured(spark, awkward_dir):
    with pytest.raises(LookupError, match=SENTENCE_MODEL_CONF_KEY):
        embed_sentence_model(spark, awkward_dir)


def test_task_uses_assigned_gpu():
    task = SimpleNamespace(resources=lambda: {"gpu": SimpleNamespace(addresses=["3"])})
    assert execution_providers(["CUDAExecutionProvider"], task)[0] == (
        "CUDAExecutionProvider",
        {"device_id": 3},
    )
    assert execution_providers(["CPUExecutionProvider"], task) == [
        "CPUExecutionProvider"
    ]


def test_chat_client_reads_api_key_from_environment(hosted, monkeypatch):
    hosted.answer = {"choices": [{"message": {"content": "A sentence."}}]}
    assert (
        HostedChatClient(URL, "arbiter").complete(ChatRequest("Pick.", {}))
        == "A sentence."
    )
    assert hosted.request.get_header("Authorization") == "Bearer made-up-key"
    assert json.loads(hosted.request.data)["messages"] == [
        {"role": "user", "content": "Pick."}
    ]
    monkeypatch.delenv(API_KEY_VARIABLE)
    with pytest.raises(RuntimeError, match=API_KEY_VARIABLE):
        HostedChatClient(URL, "arbiter")


def test_hosted_model_returns_vectors_in_input_order(hosted):
    hosted.answer = {
        "data": [{"index": 1, "embedding": [2.0]}, {"index": 0, "embedding": [1.0]}]
    }
    assert parse_model(f"hosted:1:small@{URL}").load()(["a", "b"]) == [[1.0], [2.0]]
    assert (hosted.request.full_url, json.loads(hosted.request.data)) == (
        URL,
        {"model": "small", "input": ["a", "b"]},
    )


@pytest.mark.parametrize(
    "specification",
    ["nobody:8:model", "builtin:8:other", "hosted:8:no-url", "onnx:folder"],
)
def test_parse_model_rejects_unknown_models(specification):
    with pytest.raises(UnknownModelError):
        parse_model(specification)


def test_select_model_supports_custom_provider():
    embedder = select_model(
        "mine",
        "tiny",
        4,
        {**PROVIDERS, "mine": lambda name, dimension: lambda: name * dimension},
    )
    assert (embedder.name, embedder.dimension, embedder.load()) == (
        "mine:tiny",
        4,
        "tiny" * 4,
    )


@pytest.mark.parametrize(
    ("headers", "wait_ms"), [({"Retry-After": "7"}, 7000), ({}, 2000)]
)
def test_throttled_error_reports_retry_delay(hosted, monkeypatch, headers, wait_ms):
    def raise_http_429(request, timeout):
        raise urllib.error.HTTPError(URL, 429, "Too Many Requests", headers, None)

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_429)
    with pytest.raises(ThrottledError) as exc_info:
        HostedChatClient(URL, "judge").complete(ChatRequest("prompt", {}))
    assert exc_info.value.wait_ms == wait_ms
