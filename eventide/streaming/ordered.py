"""Ordered per-key state for streams: running sums released in event order.

Rows reach a stateful function in arrival order, not event order.  Each
sensor's readings are buffered in its state and released once the watermark
has passed them, sorted by ``(epoch_s, record_id)``; the running total lives in
the state, so it survives restarts through the checkpoint and no reading is
counted twice.  An event-time timeout releases a quiet sensor's buffer when the
watermark moves past it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventide.session import ship_package

OUTPUT_SCHEMA = "record_id long, sensor_id string, epoch_s long, running_sum double"
STATE_SCHEMA = "total double, pending string"


def _release(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (sensor,) = key
    total, pending = 0.0, []
    if state.exists:
        total, pending_text = state.get
        pending = json.loads(pending_text)
    if not state.hasTimedOut:
        for b in batches:
            pending += [[int(r), int(e), float(t)] for r, e, t in zip(b["record_id"], b["epoch_s"], b["temperature"])]
    watermark_s = state.getCurrentWatermarkMs() / 1000.0
    ready = sorted((p for p in pending if p[1] < watermark_s), key=lambda p: (p[1], p[0]))
    rest = [p for p in pending if p[1] >= watermark_s]
    out = []
    for rid, epoch, temp in ready:
        total += temp
        out.append((rid, sensor, epoch, total))
    state.update((total, json.dumps(rest)))
    if rest:
        state.setTimeoutTimestamp(int(min(p[1] for p in rest) * 1000) + 1)
    if out:
        yield pd.DataFrame(out, columns=["record_id", "sensor_id", "epoch_s", "running_sum"])


def running_sum_stream(readings: DataFrame, out_root: str, checkpoint: str, delay: str = "3 hours",
                       available_now: bool = True):
    """Running temperature sum per sensor, one output per reading, in event order.

    ``readings`` is a stream of parsed sensor readings; ``delay`` bounds how
    late a reading may arrive.  Outputs are appended as Parquet.
    """
    ship_package(readings.sparkSession)
    out = (readings.withWatermark("event_time", delay)
           .select("record_id", "sensor_id", "epoch_s", "temperature", "event_time")
           .groupBy("sensor_id")
           .applyInPandasWithState(_release, OUTPUT_SCHEMA, STATE_SCHEMA, "append",
                                   GroupStateTimeout.EventTimeTimeout))
    writer = (out.writeStream.outputMode("append").format("parquet").option("path", out_root)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


COUNT_OUTPUT = "record_id long, mid string, ts long, ordinal long"


def _count(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (mid,) = key
    seen = state.get[0] if state.exists else 0
    rows = pd.concat(list(batches), ignore_index=True).sort_values(["arrival_ts", "record_id"], kind="stable")
    ordinals = range(seen + 1, seen + 1 + len(rows))
    state.update((seen + len(rows),))
    yield pd.DataFrame({"record_id": rows["record_id"].astype("int64"), "mid": mid,
                        "ts": rows["ts_ms"].astype("int64"), "ordinal": list(ordinals)})


def running_count_stream(starts: DataFrame, out_root: str, checkpoint: str, available_now: bool = True):
    """Ordinal of each app start within its device, counted in arrival order; the count lives in state."""
    ship_package(starts.sparkSession)
    out = (starts.where("mid IS NOT NULL").select("record_id", "mid", "ts_ms", "arrival_ts")
           .groupBy("mid")
           .applyInPandasWithState(_count, COUNT_OUTPUT, "seen long", "append", GroupStateTimeout.NoTimeout))
    writer = (out.writeStream.outputMode("append").format("parquet").option("path", out_root)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
