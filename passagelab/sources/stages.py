"""Checkpoint the output of each pipeline stage for inspection and restarts."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from passagelab.sources.histograms import LengthObserver, count_lengths
from passagelab.sources.versioned import Properties, VersionedTable

LENGTH_BIN_WIDTH = 16


class Stages:
    """Stores the stage outputs of one run under ``<base_path>/<run>/<stage>``.

    Attributes:
        no_reuse: stages to recompute even if their output could be reused.
        bin_width: if set, a length histogram with this bin width is stored alongside each stage.
        computed: stages this instance has computed so far.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        run: str,
        no_reuse: Sequence[str] = (),
        bin_width: int | None = None,
    ) -> None:
        if bin_width is not None and bin_width < 1:
            raise ValueError(f"bin_width must be at least 1, not {bin_width}")
        self.spark = spark
        self.path = f"{base_path}/{run}"
        self.no_reuse = no_reuse
        self.bin_width = bin_width
        self.computed: list[str] = []

    def keep(
        self, stage: str, df: DataFrame, inputs: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Write a stage's output and read it back, so that downstream stages do not recompute it."""
        observer = LengthObserver(df, self.bin_width) if self.bin_width else None
        written_df = self._table(stage).replace(
            observer.rows if observer else df, {"inputs": inputs}
        )
        if observer:
            self._table(f"{stage}/lengths").replace(
                observer.histogram(written_df), self._counted(stage)
            )
        self.computed.append(stage)
        return written_df

    def reuse_or_keep(
        self, stage: str, inputs: Mapping[str, Any], compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Reuse the stage's output if it was built from the same ``inputs``; otherwise compute and store it."""
        if self.can_reuse(stage, self._table(stage).properties.get("inputs"), inputs):
            return self.read(stage)
        return self.keep(stage, compute(), inputs)

    def can_reuse(
        self, stage: str, recorded_inputs: Any, inputs: Mapping[str, Any]
    ) -> bool:
        """Return whether reuse is enabled for the stage and ``recorded_inputs`` match the current ``inputs``."""
        return stage not in self.no_reuse and recorded_inputs == json.loads(
            json.dumps(inputs)
        )

    def read(self, stage: str) -> DataFrame:
        """Read the output of a completed stage."""
        return self._table(stage).read()

    def lengths(self, stage: str) -> DataFrame:
        """Return the length histogram of a completed stage.

        Scans the stage's output once, and only if no histogram is stored for this version and bin width.
        """
        histogram_table = self._table(f"{stage}/lengths")
        properties = self._counted(stage)
        if histogram_table.properties == properties:
            return histogram_table.read()
        return histogram_table.replace(
            count_lengths(self.read(stage), properties["bin_width"]), properties
        )

    def identity(self, stage: str) -> str:
        """Return a fingerprint that changes whenever the stage is rewritten, for use in downstream stage inputs."""
        return ",".join(sorted(self._table(stage).folders_in_use()))

    def _counted(self, stage: str) -> Properties:
        return {
            "version": self._table(stage).version,
            "bin_width": self.bin_width or LENGTH_BIN_WIDTH,
        }

    def _table(self, stage: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/{stage}")
