"""Starts a job's sinks as separate streaming queries and monitors them."""

import logging
import time
import zlib
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tagtide.session import STREAM_SETTINGS, default_settings

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FinalizingSink:
    """A sink with a finalization step that may run only after it has caught up on every source partition."""

    writer: DataStreamWriter
    settle: Callable[[], None]


Sinks = Mapping[str, DataStreamWriter | FinalizingSink]
ProgressHandler = Callable[[str, StreamingQueryProgress], None]

_POLL_SECONDS = 0.25


class SinkFailed(RuntimeError):
    """Raised when a sink fails. The job's other sinks are stopped."""

    def __init__(self, sink: str, cause: StreamingQueryException) -> None:
        super().__init__(f"sink '{sink}' failed: {cause}")
        self.sink = sink


@dataclass(frozen=True)
class StreamRun:
    """Runs a streaming job with the given checkpoint and trigger settings.

    Each sink has its own checkpoint under `checkpoint_root`, so restarting a job with the same root
    resumes every sink where it stopped. Without `interval_seconds` the job processes all available
    input and exits; with it, the job keeps polling for new input at that interval.
    """

    checkpoint_root: str
    interval_seconds: float | None = None

    def execute(self, sinks: Sinks, on_progress: ProgressHandler | None = None) -> None:
        """Run until the available input is processed or any sink terminates, then stop the others.

        `on_progress` is called once for each non-empty batch. Raises SinkFailed if a sink fails.
        """
        finalizing_sinks = [
            sink for sink in sinks.values() if isinstance(sink, FinalizingSink)
        ]
        # Only an availableNow run can tell when it has caught up, so repeat one at each interval.
        while finalizing_sinks and self.interval_seconds is not None:
            next_run_at = time.monotonic() + self.interval_seconds
            StreamRun(self.checkpoint_root).execute(sinks, on_progress)
            time.sleep(max(next_run_at - time.monotonic(), 0))
        with ExitStack() as stack:
            queries = {}
            for name, sink in sinks.items():
                queries[name] = self._start(
                    name, sink.writer if isinstance(sink, FinalizingSink) else sink
                )
                stack.callback(queries[name].stop)
            self._watch(queries, on_progress)
        for sink in finalizing_sinks:
            sink.settle()

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        if self.interval_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int(self.interval_seconds * 1000)} milliseconds"
            )
        # Query names must be unique across all jobs in a session.
        writer = writer.queryName(
            f"{name}_{zlib.crc32(self.checkpoint_root.encode()):08x}"
        )
        # A query copies the session configuration when it starts.
        with default_settings(SparkSession.active(), STREAM_SETTINGS):
            return writer.option(
                "checkpointLocation", f"{self.checkpoint_root}/{name}"
            ).start()

    def _watch(
        self,
        active_queries: dict[str, StreamingQuery],
        on_progress: ProgressHandler | None,
    ) -> None:
        last_reported_batch = dict.fromkeys(active_queries, -1)
        while active_queries:
            for name, query in list(active_queries.items()):
                try:
                    terminated = query.awaitTermination(_POLL_SECONDS)
                except StreamingQueryException as error:
                    raise SinkFailed(name, error) from error
                for progress in (
                    _get_progress_after(query, last_reported_batch[name])
                    if on_progress
                    else ()
                ):
                    on_progress(name, progress)
                    last_reported_batch[name] = progress.batchId
                if terminated and self.interval_seconds is not None:
                    log.warning("sink '%s' was stopped, so the job ends", name)
                    return
                if terminated:
                    del active_queries[name]


def _get_progress_after(
    query: StreamingQuery, batch_id: int
) -> list[StreamingQueryProgress]:
    """Return progress for non-empty batches after `batch_id`. An idle query reports the id of its next batch."""
    last_progress = query.lastProgress
    if (
        last_progress is None
        or last_progress.batchId - (last_progress.numInputRows == 0) <= batch_id
    ):
        return []
    return [
        progress
        for progress in query.recentProgress
        if progress.batchId > batch_id and progress.numInputRows
    ]
