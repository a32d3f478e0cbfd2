"""Structured Streaming versions of the loaders, and how to stop them cleanly."""

from __future__ import annotations

import time

from pyspark.sql.streaming import StreamingQuery


def stop_between_batches(query: StreamingQuery, wait_s: float = 120.0, poll_s: float = 0.1) -> None:
    """Stop ``query`` once its running micro-batch has finished (waiting at most ``wait_s``).

    Stopping in the middle of a micro-batch interrupts its write; the batch is simply run again
    after a restart, but Spark then has to classify the interruption, which it does with a
    regular expression over the error text that can exhaust the stream thread's stack. Waiting
    for the trigger to finish keeps stops at batch boundaries.
    """
    deadline = time.monotonic() + wait_s
    while query.isActive and query.status.get("isTriggerActive") and time.monotonic() < deadline:
        time.sleep(poll_s)
    query.stop()
