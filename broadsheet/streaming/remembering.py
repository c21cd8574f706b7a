"""Stateful streaming jobs whose logic depends on message order within a key.

A per-key state function would send all messages for a hot key to a single task. These jobs store their
state in a table instead and update it with batch operators, which aggregate or split skewed keys.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame

from broadsheet.storage.batches import BatchFolder
from broadsheet.storage.ledger import Ledger
from broadsheet.streaming.job import StreamJob


@dataclass(frozen=True)
class BatchResult:
    """A batch's output (``findings``), new state rows (``learned``), their key range (``span``) and the eviction cutoff."""

    findings: DataFrame
    learned: DataFrame
    span: tuple[int, int]
    forget_below: int
    notes: Mapping = field(default_factory=dict)


class StatefulJob(StreamJob):
    """Appends each batch's results to ``output``, then appends its state updates to the state table.

    If the job fails between the two writes, the batch is recomputed from the same state and the output that
    already exists is not written again. State rows expire in ``_memory_key`` order.
    """

    _output_schema: ClassVar[str]
    _memory_schema: ClassVar[str]
    _memory_key: ClassVar[str]

    def __init__(self, source: DataFrame, output: str, state: str):
        super().__init__(source, output, state)
        self._findings = BatchFolder(self.spark, output, self._output_schema)
        self._memory = Ledger(
            self.spark, f"{state}/memory", self._memory_schema, self._memory_key
        )

    @abstractmethod
    def _advance(self, batch_df: DataFrame, batch_id: int) -> BatchResult:
        """Compute a batch's output and state updates from the previous state, as returned by ``memory``."""

    def results(self) -> DataFrame:
        return self._findings.read()

    def memory(self) -> DataFrame:
        """Return the job's current state."""
        return self._memory.read()

    def _flush(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._memory.notes.get("batch_id") == batch_id:
            return
        result = self._advance(batch_df, batch_id)
        self._findings.append(self._batch_name(batch_id), result.findings)
        self._memory.append(
            result.learned,
            {**result.notes, "batch_id": batch_id},
            result.span,
            result.forget_below,
        )
