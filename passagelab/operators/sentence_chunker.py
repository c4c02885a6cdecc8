"""Sentence-based chunking, implemented with the same :class:`BatchStep` API as user-defined steps."""

from __future__ import annotations

import re
from dataclasses import dataclass

import pandas as pd

from passagelab.functions.text import WHITE_SPACE
from passagelab.operators.steps import BatchStep


@dataclass
class SentenceChunker(BatchStep):
    """Split each text into non-overlapping chunks of ``sentences_per_chunk`` sentences."""

    consumes = "text string"
    produces = "original_document_id string, text string"

    sentences_per_chunk: int = 3

    def __post_init__(self) -> None:
        if self.sentences_per_chunk < 1:
            raise ValueError(
                f"A chunk needs at least one sentence, not {self.sentences_per_chunk}"
            )

    def setup(self) -> None:
        self._stretch = re.compile(r"[^.!?\n]+[.!?]*")
        self._letter_or_number = re.compile(r"[^\W_]")

    def transform(self, batch: pd.DataFrame) -> pd.DataFrame:
        chunks = [
            (f"{document_id}_{chunk_index}", document_id, chunk)
            for document_id, text in batch["text"].dropna().items()
            for chunk_index, chunk in enumerate(self._groups(text))
        ]
        return pd.DataFrame(
            chunks, columns=["id", "original_document_id", "text"]
        ).set_index("id")

    def _groups(self, text: str) -> list[str]:
        sentences = [
            s.strip(WHITE_SPACE)
            for s in self._stretch.findall(text)
            if self._letter_or_number.search(s)
        ]
        size = self.sentences_per_chunk
        return [
            " ".join(sentences[start : start + size])
            for start in range(0, len(sentences), size)
        ]
