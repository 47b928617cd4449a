"""Write a stream to the warehouse with exactly-once semantics.

These jobs must not drop late rows, so their state could never be evicted by a watermark. They
therefore keep it in warehouse tables, where it is columnar, compressed and queryable, rather than
in the executors' state stores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fraudmart.storage.warehouse import Draft, Warehouse

Step = Callable[[Draft], Any]


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies each micro-batch to the warehouse.

    ``apply`` processes a batch. ``then`` may return follow-up steps, each committed separately.

    The batch ID and step index are committed atomically with each step's changes, so completed
    steps are skipped if Spark replays the batch after a restart. The checkpoint is also stored in
    the warehouse, under the job's ``name``, to keep it consistent with the committed progress.
    """

    name: str
    warehouse: Warehouse
    stream: DataFrame
    apply: Callable[[Draft, DataFrame], Any]
    then: Callable[[DataFrame], Iterable[Step]] = lambda batch_df: ()

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume the stream, passing keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self.stream.writeStream.foreachBatch(self.process)
        writer = writer.option(
            "checkpointLocation", f"{self.warehouse.root}/_streams/{self.name}"
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Run and commit each step of a micro-batch, skipping steps that are already committed."""
        progress_key = f"stream:{self.name}"
        last_committed = self.warehouse.snapshot().notes.get(progress_key, [-1, 0])
        for step_index, step in enumerate(
            [lambda draft: self.apply(draft, batch_df), *self.then(batch_df)]
        ):
            if [batch_id, step_index] > last_committed:
                with self.warehouse.change() as draft:
                    step(draft)
                    draft.notes[progress_key] = [batch_id, step_index]
