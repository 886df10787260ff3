"""Both customer patterns over one stream of named events, with bounded state per name.

Events are buffered per name until the watermark passes them and then
processed in ``(ts, record_id)`` order.  The state keeps only what the
patterns need: the number of views still waiting for a favourite (a
favourite closes all of them) and the views of the last ``within_ms``.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.session import ship_package

OUTPUT_SCHEMA = "pattern string, closing_record_id long, name string, closing_ts long, matches long"
STATE_SCHEMA = "waiting long, recent string, pending string"


def _step(n: int, within_ms: int):
    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (name,) = key
        waiting, recent, pending = 0, [], []
        if state.exists:
            waiting, recent_text, pending_text = state.get
            recent, pending = json.loads(recent_text), json.loads(pending_text)
        if not state.hasTimedOut:
            for b in batches:
                pending += [[int(t), int(r), int(k)] for t, r, k in zip(b["ts"], b["record_id"], b["type"])]
        watermark = state.getCurrentWatermarkMs()
        ready = sorted(p for p in pending if p[0] < watermark)
        pending = [p for p in pending if p[0] >= watermark]
        out = []
        for ts, rid, kind in ready:
            if kind == 0:
                waiting += 1
                recent = [t for t in recent if t > ts - within_ms] + [ts]
                if len(recent) >= n:
                    out.append(("three_views", rid, name, ts, len(recent) - (n - 1)))
            elif waiting:
                out.append(("view_then_favourite", rid, name, ts, waiting))
                waiting = 0
        if ready:
            recent = [t for t in recent if t > ready[-1][0] - within_ms]
        state.update((waiting, json.dumps(recent), json.dumps(pending)))
        if pending:
            state.setTimeoutTimestamp(min(p[0] for p in pending) + 1)
        if out:
            yield pd.DataFrame(out, columns=["pattern", "closing_record_id", "name", "closing_ts", "matches"])
    return run


def potential_customers_stream(events: DataFrame, out_root: str, checkpoint: str, delay: str = "3 hours",
                               n: int = 3, within_ms: int = 60_000, available_now: bool = True):
    """Run both patterns over a stream of parsed named events; matches are appended as Parquet."""
    ship_package(events.sparkSession)
    out = (events.withColumn("event_time", F.timestamp_millis("ts")).withWatermark("event_time", delay)
           .select("record_id", "name", "type", "ts", "event_time")
           .groupBy("name")
           .applyInPandasWithState(_step(n, within_ms), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
                                   GroupStateTimeout.EventTimeTimeout))
    writer = (out.writeStream.outputMode("append").format("parquet").option("path", out_root)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
