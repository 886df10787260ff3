"""Customer activity maintained change by change, against the batch job; all changes are made up."""

import datetime as dt
import json

import numpy as np
from eventide.streaming.activity import MaintainedActivity


def _messages():
    """Inserts, updates and deletes of a few rows, out of order, redelivered, and some cut short."""
    rng, live, out = np.random.default_rng(5), {}, []
    tables = {"interactive_events": ("weixin_event_id", "event_key", "record_date", "0234567"),
              "activity_records": ("record_id", "status", "attribute", "0123")}
    for seq in range(400):
        table = list(tables)[int(rng.integers(2))]
        key, kind, detail, kinds = tables[table]
        row = {key: str(rng.integers(12)), "cust_id": [None, "a", "b", "c"][rng.integers(4)],
               kind: kinds[rng.integers(len(kinds))], detail: [None, "0", "1", "2"][rng.integers(4)]}
        old = live.get((table, row[key]))
        op = "INSERT" if old is None else ["UPDATE", "DELETE"][int(rng.random() < 0.4)]
        value = {"data": [old if op == "DELETE" else row], "table": table, "database": "crm", "type": op, "es": seq, "isDdl": False}
        if op == "UPDATE":
            value["old"] = [{k: v for k, v in old.items() if row[k] != v}]
        live[table, row[key]] = None if op == "DELETE" else row
        text = json.dumps(value)
        out.append((seq, text[:40] if seq % 37 == 5 else text))
        if seq % 9 == 0:
            out.append((seq, text))
    for k in range(0, len(out) - 5, 11):
        out[k], out[k + 5] = out[k + 5], out[k]
    return out


def test_state_has_a_part_per_core_whatever_queries_shuffle_into(spark, tmp_path):
    schema = "message_id long, kafka_offset long, format string, value string, arrival_ts timestamp"
    rows = [(k, seq, "canal", value, dt.datetime(2024, 3, 1)) for k, (seq, value) in enumerate(_messages()[:50])]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "landing"))
    MaintainedActivity(str(tmp_path / "state")).catch_up(spark.readStream.schema(schema).parquet(str(tmp_path / "landing")))
    for query in ("signed", "changed"):
        parts = [p for p in (tmp_path / "state/checkpoints" / query / "state/0").iterdir() if p.name.isdigit()]
        assert len(parts) == spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
