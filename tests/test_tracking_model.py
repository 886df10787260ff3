"""Tracking jobs checked against plain-Python statements of their rules."""

import datetime as dt
import hashlib
import json
import urllib.parse

import pandas as pd
import pytest

from eventide.plans import tracking as plans
from tests.compare import duck

DEVICE_KEYS = ["idfa", "imei", "Imei", "Idfa", "IMEI", "android_id", "androidid", "IDFA"]


def _pairs(query):
    out = []
    for part in query.split("&"):
        name, eq, value = part.partition("=")
        try:
            out.append((urllib.parse.unquote_plus(name, errors="strict"),
                        urllib.parse.unquote_plus(value, errors="strict")))
        except UnicodeDecodeError:
            out.append((None, None))
    return out


def _first(pairs, name):
    for n, v in pairs:
        if n == name:
            return v
    return None


def _device(pairs):
    for k in DEVICE_KEYS:
        v = _first(pairs, k)
        if v is not None and v not in ("", "undefined"):
            return v
    return None


def _events(base):
    ev = duck("SELECT * FROM tracked_events", base)
    rows = []
    for r in ev.to_dict("records"):
        try:
            j = json.loads(r["all_json"])
        except ValueError:
            continue
        if not isinstance(j, dict):
            continue
        r["j"] = j
        p = j.get("properties")
        r["P"] = p if isinstance(p, dict) else {}
        rows.append(r)
    return rows


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def test_normalize_ad_clicks_matches_model(spark, sf):
    req = duck("SELECT DISTINCT * FROM ad_click_requests", sf)
    want = {}
    for r in req.to_dict("records"):
        p = _pairs(r["query"])
        ts = _first(p, "ts")
        digits = "".join(ch for ch in ts if ch.isdigit()) if ts is not None else ""
        want[int(r["click_request_id"])] = (r["project"], r["channel"], _device(p) or "undefined",
                                            int(digits) if digits else None, _first(p, "callback"),
                                            _first(p, "utm_campaign"), int(pd.Timestamp(r["received_at"]).timestamp()))
    got = {r.click_request_id: (r.project, r.channel, r.device_id, r.track_id, r.callback, r.utm_campaign,
                                r.created_at) for r in plans.normalize_ad_clicks(spark, sf).collect()}
    assert got == want and got


def test_attribute_installs_matches_model(spark, sf):
    clicks = []
    for r in duck("SELECT DISTINCT * FROM ad_click_requests", sf).to_dict("records"):
        d = _device(_pairs(r["query"]))
        if d is not None:
            clicks.append((r["project"], d.replace('"', ""), int(pd.Timestamp(r["received_at"]).timestamp()),
                           int(r["click_request_id"]), r["channel"]))
    starts = {}
    for r in _events(sf):
        if r["event"] != "$AppStart":
            continue
        key = (r["project"], r["distinct_id"], int(r["track_id"]), int(r["created_at"]))
        ids = starts.setdefault(key, set())
        for v in (r["j"].get("anonymous_id"), r["P"].get("$device_id"), r["P"].get("imei"), r["P"].get("idfa")):
            v = _text(v)
            if v:
                ids.add(v)
    want = {}
    for (project, did, tid, t), ids in starts.items():
        variants = ids | {hashlib.md5(i.encode()).hexdigest() for i in ids}
        day = dt.datetime.fromtimestamp(t, dt.timezone.utc).date()
        best = None
        for cp, cd, ct, cid, ch in clicks:
            cday = dt.datetime.fromtimestamp(ct, dt.timezone.utc).date()
            if cp == project and cd in variants and ct <= t and day - dt.timedelta(days=3) <= cday <= day:
                if best is None or (ct, cid) > (best[0], best[1]):
                    best = (ct, cid, ch)
        if best:
            want[(project, did, tid, t)] = (best[1], best[0], best[2])
    got = {(r.project, r.distinct_id, r.track_id, r.start_at): (r.click_request_id, r.click_at, r.channel)
           for r in plans.attribute_installs(spark, sf).collect()}
    assert got == want


def test_extract_utm_matches_model(spark, sf):
    urls = {_text(r["P"].get("$url")) for r in _events(sf)} - {None}
    want = {}
    for u in urls:
        q = u.split("?", 1)[1].split("#", 1)[0] if "?" in u else None
        vals = []
        for f in ["source", "medium", "campaign", "content", "term"]:
            raw = None
            if q is not None:
                for part in q.split("&"):
                    n, eq, v = part.partition("=")
                    if n == f"utm_{f}":
                        raw = v
                        break
            if raw is None:
                vals.append(None)
            else:
                try:
                    vals.append(urllib.parse.unquote_plus(raw, errors="strict"))
                except UnicodeDecodeError:
                    vals.append(None)
        want[u] = tuple(vals)
    got = {r.url: (r.utm_source, r.utm_medium, r.utm_campaign, r.utm_content, r.utm_term)
           for r in plans.extract_utm(spark, sf).collect()}
    assert got == want and got


def _as_text(t):
    return tuple(str(x) for x in t)


def _order(r):
    t = r["P"].get("$time")
    return (r["created_at"], t if isinstance(t, int) else -1, r["all_json"])


def test_property_catalog_matches_model(spark, sf):
    groups = {}
    for r in _events(sf):
        if r["event"] is None:
            continue
        k = (r["project"], r["lib"], r["remark"], r["event"])
        groups.setdefault(k, []).append(r)
    want = {}
    for k, rows in groups.items():
        best = min(rows, key=lambda r: (-len(r["P"]), _order(r)))
        want[k] = (list(best["P"].keys()), len(rows), min(r["created_at"] for r in rows),
                   max(r["created_at"] for r in rows))
    got = {(r.project, r.lib, r.remark, r.event): (list(r.properties), r.total_count, r.first_at, r.last_at)
           for r in plans.property_catalog(spark, sf).collect()}
    assert got == want


def test_user_profiles_matches_model(spark, sf):
    groups = {}
    for r in _events(sf):
        if r["type"] not in ("profile_set", "profile_set_once", "track_signup"):
            continue
        lib = r["j"].get("lib", {}).get("$lib") if isinstance(r["j"].get("lib"), dict) else None
        k = (r["project"], r["distinct_id"], lib, _text(r["j"].get("map_id")), _text(r["j"].get("original_id")))
        groups.setdefault(k, []).append(r)
    want = {}
    for k, rows in groups.items():
        rows.sort(key=_order)
        uid, profile = None, None
        for r in rows:
            cands = [_text(r["P"].get(f)) for f in ("userId", "user_id", "uid")]
            ne = [c for c in cands if c not in (None, "")]
            if ne:
                uid = ne[0]
            if r["type"] == "profile_set":
                profile = r["P"]
        want[k] = (uid, profile, min(x["created_at"] for x in rows), max(x["created_at"] for x in rows))
    got = {(r.project, r.distinct_id, r.lib, r.map_id, r.original_id):
           (r.user_id, json.loads(r.profile) if r.profile else None, r.created_at, r.updated_at)
           for r in plans.user_profiles(spark, sf).collect()}
    assert got == want


def test_extract_properties_matches_model(spark, sf):
    ev = duck("SELECT distinct_id, created_at, event, all_json FROM tracked_events", sf)
    want = []
    for r in ev.to_dict("records"):
        try:
            j = json.loads(r["all_json"])
        except ValueError:
            j = None
        p = j.get("properties") if isinstance(j, dict) else None
        if isinstance(p, dict):
            want.append((r["distinct_id"], r["created_at"], r["event"], _text(p.get("$lib")), tuple(p.keys()), len(p)))
        else:
            want.append((r["distinct_id"], r["created_at"], r["event"], None, None, None))
    got = [(r.distinct_id, r.created_at, r.event, r.lib_json, tuple(r["keys"]) if r["keys"] is not None else None,
            r.key_count) for r in plans.extract_properties(spark, sf).collect()]
    assert sorted(got, key=_as_text) == sorted(want, key=_as_text)


@pytest.mark.parametrize("base_name", ["sf0.01", "odd"])
def test_attribute_click_ids_matches_model(spark, data_root, base_name):
    import os
    base = os.path.join(data_root, base_name)
    rows = _events(base)
    pairs = set()
    for r in rows:
        if r["type"] in ("profile_set", "profile_set_once", "track_signup"):
            cands = [_text(r["P"].get(f)) for f in ("userId", "user_id", "uid")]
            ne = [c for c in cands if c not in (None, "")]
            if ne:
                orig = _text(r["j"].get("original_id"))
                pairs.add((r["project"], ne[0], orig if orig else r["distinct_id"]))
    views = []
    for r in rows:
        if r["event"] == "$pageview":
            url = _text(r["P"].get("$url"))
            if url and "?" in url:
                q = url.split("?", 1)[1].split("#", 1)[0]
                bd = None
                for part in q.split("&"):
                    n, eq, v = part.partition("=")
                    if n == "bd_vid":
                        bd = v if eq else ""
                        break
                if bd:
                    views.append((r["project"], r["distinct_id"], r["created_at"], bd))
    purchases = {(r["project"], r["distinct_id"], int(r["track_id"]), int(r["created_at"]))
                 for r in rows if r["event"] == "purchase"}
    want = {}
    for p, d, tid, t in purchases:
        users = {u for project, u, a in pairs if (project, a) == (p, d)}
        aliases = {a for project, u, a in pairs if project == p and u in users} | {d}
        best = None
        for vp, vd, vt, bd in views:
            if vp == p and vd in aliases and vt <= t and (best is None or (vt, bd) > best):
                best = (vt, bd)
        if best:
            want[(p, d, tid, t)] = (best[1], best[0])
    got = {(r.project, r.distinct_id, r.track_id, r.purchase_at): (r.bd_vid, r.view_at)
           for r in plans.attribute_click_ids(spark, base).collect()}
    assert got == want
