"""Pretrained sentence encoders exported to ONNX.

Requires ``onnxruntime`` and ``tokenizers`` on the executors.
"""

from __future__ import annotations

from pathlib import Path
from typing import Any

import numpy as np
from pyspark import SparkFiles, TaskContext

from passagelab.functions.matrices import normalize_rows


class SentenceModel:
    """Sentence encoder that mean-pools a transformer's hidden states and L2-normalizes the result.

    ``model_dir`` contains ``model.onnx`` and ``tokenizer.json``. It is either a path available on every executor or
    the name of an archive distributed with the job. Texts longer than the model's context window are split into
    multiple windows and pooled together instead of being truncated.
    """

    def __init__(
        self, model_dir: str, window_tokens: int = 256, windows_per_run: int = 64
    ) -> None:
        import onnxruntime
        from tokenizers import Tokenizer

        local_dir = (
            Path(model_dir)
            if Path(model_dir).is_dir()
            else Path(SparkFiles.get(model_dir))
        )
        self._tokenizer = Tokenizer.from_file(str(local_dir / "tokenizer.json"))
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._text_tokens = window_tokens - self._tokenizer.num_special_tokens_to_add(
            False
        )
        self._windows_per_run = windows_per_run

        task_context = TaskContext.get()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = task_context.cpus() if task_context else 0
        providers = execution_providers(
            onnxruntime.get_available_providers(), task_context
        )
        self._session = onnxruntime.InferenceSession(
            str(local_dir / "model.onnx"), options, providers
        )

    def __call__(self, texts: list[str]) -> np.ndarray:
        # Batch windows of similar length together to minimize padding.
        windows = [
            (row_index, ids)
            for row_index, text in enumerate(texts)
            for ids in self._windows(text)
            if ids
        ]
        windows.sort(key=lambda window: len(window[1]))
        state_sums = np.zeros((len(texts), self._session.get_outputs()[0].shape[-1]))
        for start in range(0, len(windows), self._windows_per_run):
            row_indices, batch_token_ids = zip(
                *windows[start : start + self._windows_per_run]
            )
            np.add.at(
                state_sums, list(row_indices), self._summed_states(batch_token_ids)
            )
        return normalize_rows(state_sums)

    def _windows(self, text: str) -> list[list[int]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        encoding.truncate(self._text_tokens)
        with_special_tokens = self._tokenizer.post_process(encoding)
        return [
            window.ids
            for window in (with_special_tokens, *with_special_tokens.overflowing)
        ]

    def _summed_states(self, batch_token_ids: tuple[list[int], ...]) -> np.ndarray:
        lengths = np.array([len(ids) for ids in batch_token_ids])
        attention_mask = np.arange(lengths.max()) < lengths[:, None]
        input_ids = np.zeros(attention_mask.shape, np.int64)
        input_ids[attention_mask] = np.concatenate(batch_token_ids)
        inputs = {
            "input_ids": input_ids,
            "attention_mask": attention_mask.astype(np.int64),
            "token_type_ids": np.zeros_like(input_ids),
        }
        hidden_states = self._session.run(
            None, {arg.name: inputs[arg.name] for arg in self._session.get_inputs()}
        )[0]
        return (hidden_states * attention_mask[:, :, None]).sum(axis=1)


def execution_providers(
    available_providers: list[str], task_context: TaskContext | None
) -> list[Any]:
    """Return ONNX execution providers: the task's assigned GPU if the runtime supports it, then the CPU fallback."""
    gpu = task_context.resources().get("gpu") if task_context else None
    if gpu and "CUDAExecutionProvider" in available_providers:
        return [
            ("CUDAExecutionProvider", {"device_id": int(gpu.addresses[0])}),
            "CPUExecutionProvider",
        ]
    return ["CPUExecutionProvider"]
