import base64
import binascii
import gzip
import json
import re
import urllib.parse

from eventide.plans import ingest as plans
from tests.compare import duck


def _decode(field):
    """Plain-Python statement of the payload decoding rules."""
    try:
        raw = base64.b64decode(urllib.parse.unquote(field), validate=True)
        if raw[:2] == b"\x1f\x8b":
            raw = gzip.decompress(raw)
        return json.loads(raw.decode("utf-8"))
    except (binascii.Error, ValueError, OSError, EOFError, UnicodeDecodeError):
        return None


def _expected(base):
    req = duck("SELECT * FROM beacon_requests", base)
    out = {}
    for r in req.to_dict("records"):
        field = r["data_list"] if r["data_list"] is not None else r["data"]
        if r["project"] is None or field is None:
            continue
        doc = _decode(field)
        items = doc if r["data_list"] is not None and isinstance(doc, list) else (
            [doc] if r["data_list"] is None and isinstance(doc, dict) else None)
        for i, ev in enumerate(items or []):
            if not isinstance(ev, dict) or not isinstance(ev.get("distinct_id"), str):
                continue
            lib = (ev.get("lib") or {}).get("$lib") if isinstance(ev.get("lib"), dict) else None
            if lib is None and isinstance(ev.get("properties"), dict):
                lib = ev["properties"].get("$lib")
            agent = (r["user_agent"] or "")[:2047] if r["user_agent"] is not None else None
            remark = "spider" if agent and "spider" in agent.lower() else (r["remark_arg"] or "normal")
            tid = ev.get("_track_id")
            out[(int(r["request_id"]), i)] = (ev["distinct_id"], ev.get("event"), int(tid) if isinstance(tid, int) else 0,
                                              lib, r["forwarded_for"] or r["remote_addr"], remark)
    return out


def test_ingest_matches_python_decoding(spark, sf):
    want = _expected(sf)
    got = {(r.request_id, r.event_index): (r.distinct_id, r.event, r.track_id, r.lib, r.ip, r.remark)
           for r in plans.ingest_beacons(spark, sf).collect()}
    assert want and got == want


def test_rejects_have_reasons(spark, sf):
    rows = plans.ingest_rejects(spark, sf).collect()
    assert rows and all(r.reason for r in rows)
    assert not [r for r in rows if re.match(r"^\s*$", r.reason)]
