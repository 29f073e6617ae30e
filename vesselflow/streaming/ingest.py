"""Stream ingestion of position events into an accepted and a dead-letter table.

Records (Kafka, or Kafka records archived as files) are decoded and parsed once
per query; well-formed events go to the accepted table, malformed records with
their raw text to the rejected table. Each table is its own checkpointed file
sink, so each lands every record exactly once across restarts and executor
loss. The plan is stateless and narrow: no shuffle, no state store, and the
throughput scales with the source's partitions.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vesselflow.operators.envelopes import (
    accepted_clean_events,
    accepted_events,
    decode_envelopes,
    parse_envelopes,
    rejected_events,
)
from vesselflow.sinks import append_stream
from vesselflow.streaming.guard import check_sink_checkpoint, claim_sink

# Bounded runs: process what is available, in as many batches as the source's
# rate limits ask for, then stop.
AVAILABLE_NOW = {"availableNow": True}


@dataclass
class IngestQueries:
    """The running sink queries of one ingestion job; as a context manager it
    stops them on leaving the block."""

    queries: dict[str, StreamingQuery]

    @property
    def accepted(self) -> StreamingQuery:
        return self.queries["accepted"]

    @property
    def rejected(self) -> StreamingQuery:
        return self.queries["rejected"]

    def __enter__(self) -> "IngestQueries":
        return self

    def __exit__(self, *exc) -> None:
        self.stop()

    def stop(self) -> None:
        """Stop every sink query that is still running. The session stays open."""
        for q in self.queries.values():
            if q.isActive:
                q.stop()

    def await_any_then_stop(self, poll_seconds: float = 1.0) -> None:
        """Wait until any sink query ends (or an interrupt arrives), then stop all.

        A query that failed re-raises its error after the others are stopped.
        """
        queries = list(self.queries.values())
        try:
            while all(q.isActive for q in queries):
                queries[0].awaitTermination(poll_seconds)
        except KeyboardInterrupt:
            pass
        finally:
            self.stop()
        self._raise_failure()

    def await_all(self, timeout_seconds: float | None = None) -> None:
        """Wait for every sink query to finish (bounded runs). Past the timeout, stop those
        left and raise TimeoutError: their tables are incomplete until the job runs again."""
        deadline = None if timeout_seconds is None else time.monotonic() + timeout_seconds
        unfinished = []
        try:
            for name, q in self.queries.items():
                if deadline is None:
                    q.awaitTermination()
                elif not q.awaitTermination(max(0.001, deadline - time.monotonic())):
                    unfinished.append(name)
        finally:
            self.stop()
        self._raise_failure()
        if unfinished:
            raise TimeoutError(f"stopped unfinished after {timeout_seconds} s: {', '.join(unfinished)}")

    def _raise_failure(self) -> None:
        for q in self.queries.values():
            err = q.exception()
            if err is not None:
                raise err


def start_checked(frame: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table, refusing a checkpoint that isn't the table's."""
    check_sink_checkpoint(frame.sparkSession, path, checkpoint)
    query = append_stream(frame, path, checkpoint, trigger=trigger).start()
    claim_sink(frame.sparkSession, path, str(query.id))
    return query


def start_ingest(
    envelopes: DataFrame,
    accepted_path: str,
    rejected_path: str,
    checkpoint_root: str,
    trigger: dict | None = None,
    now: datetime | str | None = None,
    policy: str = "malformed",
) -> IngestQueries:
    """Start the two sinks of the ingestion on a streaming frame of records.

    Checkpoints go to <checkpoint_root>/accepted and <checkpoint_root>/rejected.
    Each sink is checked against its checkpoint first (see guard). trigger is a
    DataStreamWriter.trigger keyword set, e.g. AVAILABLE_NOW for a bounded run;
    by default micro-batches run back to back. now fixes processed_at and
    rejected_at for repeatable runs; by default it is each batch's start time.
    policy chooses what is rejected: every malformed payload (default), or only
    missing and blank ones ("blank").
    """
    parsed = decode_envelopes(envelopes, policy)
    root = checkpoint_root.rstrip("/")
    acc = accepted_events(parsed, now)
    rej = rejected_events(parsed, now)
    # Check both pairs before starting either, so a refusal leaves nothing running.
    spark = envelopes.sparkSession
    check_sink_checkpoint(spark, accepted_path, f"{root}/accepted")
    check_sink_checkpoint(spark, rejected_path, f"{root}/rejected")
    queries = {"accepted": start_checked(acc, accepted_path, f"{root}/accepted", trigger)}
    try:
        queries["rejected"] = start_checked(rej, rejected_path, f"{root}/rejected", trigger)
    except Exception:
        queries["accepted"].stop()
        raise
    return IngestQueries(queries)


def start_clean_ingest(
    envelopes: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    now: datetime | str | None = None,
) -> StreamingQuery:
    """Stream the accepted events that also pass the batch position rules into one
    checkpointed Parquet table."""
    clean = accepted_clean_events(accepted_events(parse_envelopes(envelopes), now))
    return start_checked(clean, path, checkpoint, trigger)
