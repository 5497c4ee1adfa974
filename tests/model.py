"""Plain-Python models of the jobs, written row by row, to check the Spark jobs against.

They read the same Parquet tables with pyarrow and follow each rule one
record at a time (sequential inserts, one trim per append, one watermark per
batch), which is slow but easy to trust on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq

INT32 = (-(2 ** 31), 2 ** 31 - 1)
TIME_RE = re.compile(r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))? \+0000 UTC")
UTC = dt.timezone.utc


def read_rows(path):
    return pq.read_table(path).to_pylist()


def unique_feed(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    return [seen[k] for k in sorted(seen)]


def decode(value):
    """(reason, message) for one msg_value."""
    if value is None:
        return "null_value", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        msg = json.loads(text)
    except ValueError:
        return "not_json", None
    if not isinstance(msg, dict):
        return "not_json", None
    if not isinstance(msg.get("MessageType"), str):
        return "no_message_type", None
    return None, msg


def as_int(v, lo=None, hi=None):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    if lo is not None and not (lo <= v <= hi):
        return None
    return v


def as_float(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


def as_str(v):
    return v if isinstance(v, str) else None


def meta(msg, name):
    md = msg.get("MetaData")
    return md.get(name) if isinstance(md, dict) else None


def body(msg, type_name, *path):
    node = msg.get("Message")
    node = node.get(type_name) if isinstance(node, dict) else None
    for p in path:
        node = node.get(p) if isinstance(node, dict) else None
    return node


def parse_time(text):
    if not isinstance(text, str):
        return None
    m = TIME_RE.fullmatch(text)
    if not m:
        return None
    frac = (m.group(2) or "")[:6].ljust(6, "0")
    try:
        return dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S").replace(microsecond=int(frac), tzinfo=UTC)
    except ValueError:
        return None


def readable(rows):
    """(row, message) for each readable record, one per seq."""
    out = []
    for r in unique_feed(rows):
        reason, msg = decode(r["msg_value"])
        if reason is None:
            out.append((r, msg))
    return out


def positions(rows):
    """Position records before the null check: seq -> (row, ShipMMSI, lat, lon)."""
    out = []
    for r, m in readable(rows):
        out.append((r, as_int(meta(m, "MMSI"), *INT32), as_float(meta(m, "latitude")), as_float(meta(m, "longitude"))))
    return out


def live_map(rows):
    state = {}
    for r, mmsi, lat, lon in positions(rows):
        if mmsi in (None, 0) or lat in (None, 0) or lon in (None, 0):
            continue
        s = state.get(mmsi)
        if s is None:
            state[mmsi] = [lat, lon, r["seq"], r["seq"], r["broker_time"]]
        else:
            s[0], s[1], s[3], s[4] = lat, lon, r["seq"], r["broker_time"]
    out = {}
    for mmsi, (lat, lon, first, last, bt) in state.items():
        out[mmsi] = dict(ShipMMSI=mmsi, Latitude=lat, Longitude=lon, x=int((lon + 180) * (1280 / 360)),
                         y=int((90 - lat) * (720 / 180)), first_seq=first, last_seq=last)
    return out


def trim_spaces(name):
    return None if name is None else name.strip(" ")


def ship_candidates(rows):
    """ship_records_job rows in first_seq order, plus the per-message list before grouping."""
    groups = {}
    for r, m in readable(rows):
        if m["MessageType"] != "ShipStaticData":
            continue
        imo = as_int(body(m, "ShipStaticData", "ImoNumber"))
        if imo is None or imo <= 0:
            continue
        dims = [as_float(body(m, "ShipStaticData", "Dimension", k)) for k in "ABCD"]
        length = None if dims[0] is None or dims[1] is None else dims[0] + dims[1]
        width = None if dims[2] is None or dims[3] is None else dims[2] + dims[3]
        six = (imo, as_int(meta(m, "MMSI")), trim_spaces(as_str(meta(m, "ShipName"))),
               as_float(body(m, "ShipStaticData", "MaximumStaticDraught")), length, width)
        key = (r["batch_id"],) + six
        if key not in groups:
            groups[key] = r
    out = []
    for key, r in groups.items():
        batch_id, imo, mmsi, name, draught, length, width = key
        rec = dict(batch_id=batch_id, first_seq=r["seq"], ImoNumber=imo, MMSI=mmsi, ShipName=name,
                   MaximumStaticDraught=draught, Length=None if length is None else int(length),
                   Width=None if width is None else int(width), broker_time=r["broker_time"])
        out.append(rec)
    return sorted(out, key=lambda d: d["first_seq"])


def ship_records(rows):
    return [c for c in ship_candidates(rows)
            if all(c[k] is not None for k in ("ImoNumber", "MMSI", "ShipName", "MaximumStaticDraught", "Length", "Width"))]


def load_ships(rows, register):
    """Sequential inserts: (table rows, accepted with first_seq, refused with reason and holder)."""
    by_imo, by_mmsi = {}, {}
    for s in register:
        by_imo[s["ImoNumber"]] = (s, None)
        by_mmsi[s["MMSI"]] = (s, None)
    accepted, refused = [], []
    for c in ship_records(rows):
        if len(c["ShipName"]) > 100:
            refused.append((c, "name_too_long", None))
        elif c["ImoNumber"] in by_imo:
            refused.append((c, "imo_taken", by_imo[c["ImoNumber"]][0]))
        elif c["MMSI"] in by_mmsi:
            refused.append((c, "mmsi_taken", by_mmsi[c["MMSI"]][0]))
        else:
            accepted.append(c)
            by_imo[c["ImoNumber"]] = (c, c["first_seq"])
            by_mmsi[c["MMSI"]] = (c, c["first_seq"])
    return accepted, refused


def register_alone(rows):
    taken_imo, taken_mmsi, out = set(), set(), []
    for c in ship_records(rows):
        if c["ImoNumber"] in taken_imo or c["MMSI"] in taken_mmsi:
            continue
        taken_imo.add(c["ImoNumber"])
        taken_mmsi.add(c["MMSI"])
        out.append(c)
    return out


def cap(history, cap_rows, chunk):
    n = len(history)
    delete = chunk * max(0, math.ceil((n - cap_rows) / chunk))
    if delete == 0:
        return list(history)
    far_future = dt.datetime.max.replace(tzinfo=UTC)
    ordered = sorted(history, key=lambda h: (h["timestamp"] is None, h["timestamp"] or far_future, h["id"]))
    return ordered[delete:]


def load_positions(rows, register, stored, cap_rows=250_000, chunk=10_000):
    accepted, _ = load_ships(rows, register)
    since = {s["MMSI"]: None for s in register}
    for a in accepted:
        since.setdefault(a["MMSI"], a["first_seq"])
    base = max((s["id"] for s in stored), default=0)
    new = []
    for r, mmsi, lat, lon in positions(rows):
        if mmsi is None or lat is None or lon is None:
            continue
        if mmsi in since and (since[mmsi] is None or since[mmsi] <= r["seq"]):
            base += 1
            new.append(dict(id=base, ShipMMSI=mmsi, Latitude=lat, Longitude=lon, timestamp=r["broker_time"]))
    keep = ("id", "ShipMMSI", "Latitude", "Longitude", "timestamp")
    return cap([{k: s[k] for k in keep} for s in stored] + new, cap_rows, chunk)


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(a))


def fixes(rows):
    out = []
    for r, m in readable(rows):
        mmsi = as_int(meta(m, "MMSI"), *INT32)
        lat, lon = as_float(meta(m, "latitude")), as_float(meta(m, "longitude"))
        t = parse_time(meta(m, "time_utc"))
        if None in (mmsi, lat, lon, t) or not (-90 <= lat <= 90 and -180 <= lon <= 180):
            continue
        out.append(dict(seq=r["seq"], batch_id=r["batch_id"], ShipMMSI=mmsi, Latitude=lat, Longitude=lon, event_time=t))
    return out


def legs(rows, by_event_time=True):
    per = defaultdict(list)
    for f in fixes(rows):
        per[f["ShipMMSI"]].append(f)
    out = {}
    for mmsi, fs in per.items():
        fs.sort(key=(lambda f: (f["event_time"], f["seq"])) if by_event_time else (lambda f: f["seq"]))
        for a, b in zip(fs, fs[1:]):
            out[(mmsi, b["seq"])] = dict(ShipMMSI=mmsi, from_seq=a["seq"], to_seq=b["seq"], from_time=a["event_time"],
                                         to_time=b["event_time"],
                                         seconds=(b["event_time"] - a["event_time"]) / dt.timedelta(seconds=1),
                                         distance_km=haversine(a["Latitude"], a["Longitude"], b["Latitude"], b["Longitude"]))
    return out


def watermark_windows(items, window_s, delay_s, keyfn):
    """Tumbling event-time windows with a per-batch watermark: counts per (window_start, key)."""
    by_batch = defaultdict(list)
    for it in items:
        by_batch[it["batch_id"]].append(it)
    watermark = None
    max_seen = None
    counts = defaultdict(list)
    for b in sorted(by_batch):
        for it in by_batch[b]:
            t = it["event_time"].timestamp()
            start = math.floor(t / window_s) * window_s
            if watermark is None or start + window_s > watermark:
                counts[(start,) + keyfn(it)].append(it)
        batch_max = max(it["event_time"].timestamp() for it in by_batch[b])
        max_seen = batch_max if max_seen is None else max(max_seen, batch_max)
        watermark = max_seen - delay_s
    return counts


def registry_keys(rows, register):
    accepted, _ = load_ships(rows, register)
    since = {s["MMSI"]: None for s in register}
    for a in accepted:
        since.setdefault(a["MMSI"], a["first_seq"])
    return since, accepted


def position_records(rows):
    return [(r, m, la, lo) for r, m, la, lo in positions(rows) if m is not None and la is not None and lo is not None]


def registry_quarantine(rows, register):
    out = set()
    groups = {}
    for r, m in readable(rows):
        if m["MessageType"] != "ShipStaticData":
            continue
        imo = as_int(body(m, "ShipStaticData", "ImoNumber"))
        if imo is None or imo <= 0:
            out.add(("imo", r["seq"], "invalid_imo"))
            continue
        dims = [as_float(body(m, "ShipStaticData", "Dimension", k)) for k in "ABCD"]
        length = None if dims[0] is None or dims[1] is None else dims[0] + dims[1]
        width = None if dims[2] is None or dims[3] is None else dims[2] + dims[3]
        key = (r["batch_id"], imo, as_int(meta(m, "MMSI")), trim_spaces(as_str(meta(m, "ShipName"))),
               as_float(body(m, "ShipStaticData", "MaximumStaticDraught")), length, width)
        if key in groups:
            out.add(("batch_duplicate", r["seq"], "duplicate"))
        else:
            groups[key] = r["seq"]
    for c in ship_candidates(rows):
        if any(c[k] is None for k in ("ImoNumber", "MMSI", "ShipName", "MaximumStaticDraught", "Length", "Width")):
            out.add(("wire", c["first_seq"], "null_field"))
    _, refused = load_ships(rows, register)
    for c, reason, _ in refused:
        out.add(("table", c["first_seq"], reason))
    return out


def identity_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    for r, m in readable(rows):
        if m["MessageType"] != "ShipStaticData":
            continue
        imo, mmsi = as_int(body(m, "ShipStaticData", "ImoNumber")), as_int(meta(m, "MMSI"))
        if imo is None or imo <= 0 or mmsi is None:
            continue
        links.append((imo, mmsi))
        a, b = find(("imo", imo)), find(("mmsi", mmsi))
        if a != b:
            parent[a] = b
    clusters = defaultdict(lambda: [set(), set(), 0])
    for imo, mmsi in links:
        c = clusters[find(("imo", imo))]
        c[0].add(imo)
        c[1].add(mmsi)
        c[2] += 1
    return {min(i): (sorted(i), sorted(m), n) for i, m, n in clusters.values() if len(i) >= 2 or len(m) >= 2}


def probe_details(rows, register, probes, radius=5):
    """For each click, the live map as it stood then, the first-seen hit and its registry row as of then."""
    plottable = [(r, m, la, lo) for r, m, la, lo in positions(rows)
                 if m not in (None, 0) and la not in (None, 0) and lo not in (None, 0)]
    accepted, _ = load_ships(rows, register)
    ships = {s["MMSI"]: (s, None) for s in register}
    for a in accepted:
        ships[a["MMSI"]] = (a, a["broker_time"])
    out = {}
    for p in probes:
        state = {}
        for r, m, la, lo in plottable:
            if r["broker_time"] <= p["clicked_at"]:
                first = state[m][2] if m in state else r["seq"]
                state[m] = (la, lo, first)
        hits = [(first, m) for m, (la, lo, first) in state.items()
                if abs(int((lo + 180) * (1280 / 360)) - p["x"]) <= radius
                and abs(int((90 - la) * (720 / 180)) - p["y"]) <= radius]
        if not hits:
            continue
        mmsi = min(hits)[1]
        if mmsi in ships:
            s, since = ships[mmsi]
            if since is None or since <= p["clicked_at"]:
                out[p["probe_id"]] = (mmsi, s["ImoNumber"], s["ShipName"])
    return out


def port_calls(rows, min_minutes=30.0, still=0.5):
    per = defaultdict(list)
    for r, m in readable(rows):
        if m["MessageType"] != "PositionReport":
            continue
        mmsi = as_int(meta(m, "MMSI"))
        lat, lon = as_float(body(m, "PositionReport", "Latitude")), as_float(body(m, "PositionReport", "Longitude"))
        sog = as_float(body(m, "PositionReport", "Sog"))
        t = parse_time(meta(m, "time_utc"))
        if None in (mmsi, lat, lon, sog, t) or mmsi == 0:
            continue
        if not (-90 <= lat <= 90 and -180 <= lon <= 180 and 0 <= sog <= 102.2):
            continue
        per[mmsi].append((t, r["seq"], sog, lat, lon))
    out = {}
    for mmsi, reps in per.items():
        reps.sort()
        run = []
        for rep in reps + [None]:
            if rep is not None and rep[2] < still:
                run.append(rep)
                continue
            if run:
                minutes = (run[-1][0] - run[0][0]) / dt.timedelta(minutes=1)
                if minutes >= min_minutes:
                    out[(mmsi, min(x[1] for x in run))] = dict(
                        last_seq=max(x[1] for x in run), arrival=run[0][0], departure=run[-1][0], stay_minutes=minutes,
                        Latitude=sum(x[3] for x in run) / len(run), Longitude=sum(x[4] for x in run) / len(run),
                        n_reports=len(run))
            run = []
    return out
