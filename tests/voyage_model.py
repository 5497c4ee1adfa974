"""Plain-Python models of the jobs on voyages, ports and encounters, one ship and one pair at a time."""

from __future__ import annotations

import datetime as dt
import heapq
import math
import re
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import model as M

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def us(t):
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def destination(text):
    text = re.sub(r"^\s+|\s+$", "", re.sub("@+$", "", text))
    return re.sub(" {2,}", " ", text).upper() or None


def by_ship(rows):
    """Each ship's fixes in order, with the destination announced by then."""
    events = defaultdict(list)
    for r, m in M.readable(rows):
        ship, t = M.as_int(M.meta(m, "MMSI"), *M.INT32), M.parse_time(M.meta(m, "time_utc"))
        if ship is None or t is None:
            continue
        kind = m["MessageType"]
        said = M.as_str(M.body(m, "ShipStaticData", "Destination")) if kind == "ShipStaticData" else None
        lat, lon, sog = (M.as_float(M.body(m, "PositionReport", x)) for x in ("Latitude", "Longitude", "Sog"))
        fix = kind == "PositionReport" and None not in (lat, lon, sog) and abs(lat) <= 90 and abs(lon) <= 180 and sog < 102.3
        events[ship].append((t, r["seq"], (lat, lon, sog) if fix else None, destination(said) if said is not None else None))
    out = {}
    for ship, rows in events.items():
        fixes, last = [], None
        for t, seq, fix, said in sorted(rows, key=lambda e: e[:2]):
            last = said or last
            if fix:
                fixes.append(dict(t=t, seq=seq, lat=fix[0], lon=fix[1], slow=fix[2] < 0.5, dest=last))
        if fixes:
            out[ship] = fixes
    return out


def stays(fixes):
    """(first, last) places in the list of a ship's fixes."""
    found, start = [], None
    for i, f in enumerate([*fixes, dict(slow=False)]):
        if f["slow"] and start is None:
            start = i
        elif not f["slow"] and start is not None:
            if fixes[i - 1]["t"] - fixes[start]["t"] >= HOUR / 2:
                found.append((start, i - 1))
            start = None
    return found


def km(a, b):
    return M.haversine(a["lat"], a["lon"], b["lat"], b["lon"])


def voyages(rows):
    out = {}
    for ship, fixes in by_ship(rows).items():
        inside = {i for a, b in stays(fixes) for i in range(a + 1, b + 1)}
        run = None
        for i in range(1, len(fixes)):
            if i in inside:
                run = None
                continue
            if run is None or run["destination"] != fixes[i]["dest"]:
                run = dict(from_time=fixes[i - 1]["t"], destination=fixes[i]["dest"], distance_km=0.0)
                out[ship, fixes[i - 1]["seq"]] = run
            run["distance_km"] += km(fixes[i - 1], fixes[i])
            run.update(to_seq=fixes[i]["seq"], to_time=fixes[i]["t"], hours=(fixes[i]["t"] - run["from_time"]) / HOUR)
    return out


def port_of_stays(rows):
    """Each stay's port, found by comparing all stays."""
    all_stays = {f[a]["seq"]: f[a] for f in by_ship(rows).values() for a, _ in stays(f)}
    label = {s: s for s in all_stays}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(all_stays, 2):
            if label[a] != label[b] and km(all_stays[a], all_stays[b]) <= 1:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def ports(rows):
    label, out = port_of_stays(rows), defaultdict(list)
    for ship, f in by_ship(rows).items():
        for a, b in stays(f):
            out[label[f[a]["seq"]],].append((ship, f[a], (f[b]["t"] - f[a]["t"]) / HOUR))
    found = {}
    for port, members in out.items():
        names = Counter(f["dest"] for _, f, _ in members if f["dest"])
        first = min((f for _, f, _ in members), key=lambda f: f["seq"])
        found[port] = dict(port_name=min(names, key=lambda n: (-names[n], n)) if names else None, latitude=first["lat"],
                           longitude=first["lon"], n_stays=len(members), n_ships=len({s for s, _, _ in members}),
                           mean_hours=sum(h for _, _, h in members) / len(members))
    return found


def trips(rows):
    label, out = port_of_stays(rows), []
    for ship, f in by_ship(rows).items():
        s = stays(f)
        for (a, b), (c, _) in zip(s, s[1:]):
            out.append((ship, label[f[a]["seq"]], label[f[c]["seq"]], (f[c]["t"] - f[b]["t"]) / HOUR,
                        sum(km(f[i], f[i + 1]) for i in range(b, c))))
    return out


def flows(rows):
    pairs = defaultdict(list)
    for ship, a, b, hours, sailed in trips(rows):
        pairs[a, b].append((ship, hours, sailed))
    return {k: dict(n_trips=len(v), n_ships=len({s for s, _, _ in v}), median_hours=median(h for _, h, _ in v),
                    mean_km=sum(d for _, _, d in v) / len(v)) for k, v in pairs.items()}


def sea_routes(rows):
    """Distances between ports over the whole graph of cells, one port after the other."""
    label, place, links = port_of_stays(rows), {}, defaultdict(dict)
    cell = lambda f: (math.floor(f["lat"] * 10), -1800 if f["lon"] == 180 else math.floor(f["lon"] * 10))
    for fixes in by_ship(rows).values():
        place |= {f["seq"]: cell(f) for f in fixes if label.get(f["seq"]) == f["seq"]}
        for a, b in zip(fixes, fixes[1:]):
            x, y = cell(a), cell(b)
            if x != y and b["t"] - a["t"] <= HOUR / 2:
                links[x][y] = links[y][x] = M.haversine(*[(c + 0.5) / 10 for c in x + y])
    out = {}
    for a in place:
        best, queue = {}, [(0.0, place[a])]
        while queue:
            d, x = heapq.heappop(queue)
            if x not in best:
                best[x] = d
                for y, step in links[x].items():
                    heapq.heappush(queue, (d + step, y))
        out |= {(a, b): dict(distance_km=best[place[b]]) for b in place if a < b and place[b] in best}
    return out


def encounters(rows, limit=0.5):
    tracks = defaultdict(list)
    for f in M.fixes(rows):
        tracks[f["ShipMMSI"]].append((us(f["event_time"]), f["seq"], f["Latitude"], f["Longitude"]))
    at = defaultdict(dict)
    for ship, fixes in tracks.items():
        fixes.sort()
        for (t0, _, la0, lo0), (t1, _, la1, lo1) in zip(fixes, fixes[1:]):
            if 0 < t1 - t0 <= 1_800_000_000:
                turn = (lo1 - lo0 + 180) % 360 - 180
                for i in range(-(-t0 // 30_000_000), -(-t1 // 30_000_000)):
                    share = (i * 30_000_000 - t0) / (t1 - t0)
                    at[i][ship] = (la0 + share * (la1 - la0), lo0 + share * turn)
    out, open_ = {}, {}
    for i in sorted(at):
        for a, b in combinations(sorted(at[i]), 2):
            d = M.haversine(*at[i][a], *at[i][b])
            if d <= limit:
                run = open_.get((a, b))
                if run is None or run["last"] != i - 1:
                    run = open_[a, b] = dict(min_distance_km=d)
                    out[a, b, (EPOCH + i * dt.timedelta(seconds=30)).replace(tzinfo=None)] = run
                run.update(last=i, end_time=EPOCH + i * dt.timedelta(seconds=30), min_distance_km=min(d, run["min_distance_km"]))
    return out


def ahead(lat, lon, sog, cog, minutes):
    delta, phi, lam, theta = sog * 1.852 * minutes / 60 / 6371, math.radians(lat), math.radians(lon), math.radians(cog)
    phi2 = math.asin(math.sin(phi) * math.cos(delta) + math.cos(phi) * math.sin(delta) * math.cos(theta))
    lam2 = lam + math.atan2(math.sin(theta) * math.sin(delta) * math.cos(phi), math.cos(delta) - math.sin(phi) * math.sin(phi2))
    return math.degrees(phi2), math.degrees(lam2)


def collisions(rows):
    latest = {}
    for r, m in M.readable(rows):
        if m["MessageType"] != "PositionReport":
            continue
        ship, t = M.as_int(M.meta(m, "MMSI")), M.parse_time(M.meta(m, "time_utc"))
        lat, lon, sog, cog = (M.as_float(M.body(m, "PositionReport", x)) for x in ("Latitude", "Longitude", "Sog", "Cog"))
        if None in (ship, t, lat, lon, sog, cog) or abs(lat) > 90 or abs(lon) > 180 or not 0 <= sog <= 102.2 or not 0 <= cog < 360:
            continue
        latest[ship] = max(latest.get(ship, (EPOCH,)), (t, r["seq"], lat, lon, sog, cog))
    now, out = max((r[0] for r in latest.values()), default=None), {}
    fresh = {s: r for s, r in latest.items() if now - r[0] <= HOUR / 2}
    for a, b in combinations(sorted(fresh), 2):
        if fresh[a][4] < 0.5 and fresh[b][4] < 0.5:
            continue
        moments = [(M.haversine(*ahead(*fresh[a][2:], (now - fresh[a][0]) / HOUR * 60 + k),
                                *ahead(*fresh[b][2:], (now - fresh[b][0]) / HOUR * 60 + k)), k) for k in range(31)]
        if min(moments)[0] <= 1.852:
            out[a, b] = dict(closest_km=min(moments)[0], closest_at=now + min(moments)[1] * HOUR / 60)
    return out


def map_tracks(rows):
    ships = defaultdict(list)
    for f in M.fixes(rows):
        if f["ShipMMSI"] and f["Latitude"] and f["Longitude"]:
            ships[f["ShipMMSI"]].append(f)
    out = {}
    for ship, fixes in ships.items():
        step, last = 0, None
        for f in sorted(fixes, key=lambda f: (f["event_time"], f["seq"])):
            x, y = int((f["Longitude"] + 180) * (1280 / 360)), int((90 - f["Latitude"]) * (720 / 180))
            if (x, y) != last:
                step, last = step + 1, (x, y)
                out[ship, step] = dict(x=x, y=y, entered_at=f["event_time"], n_fixes=0)
            out[ship, step]["left_at"] = f["event_time"]
            out[ship, step]["n_fixes"] += 1
    return out


def congestion(rows):
    label, lying = port_of_stays(rows), defaultdict(list)
    for f in by_ship(rows).values():
        for a, b in stays(f):
            hour = f[a]["t"].replace(minute=0, second=0, microsecond=0)
            while hour <= f[b]["t"]:
                lying[label[f[a]["seq"]], hour.replace(tzinfo=None)].append((f[a]["t"], f[b]["t"], hour))
                hour += HOUR
    out = {}
    for key, there in lying.items():
        hour = there[0][2]
        moments = [max(a, hour) for a, _, _ in there]
        out[key] = dict(arrivals=sum(a >= hour for a, _, _ in there), departures=sum(b < hour + HOUR for _, b, _ in there),
                        most_at_once=max(sum(a <= t <= b for a, b, _ in there) for t in moments),
                        ship_hours=sum((min(b, hour + HOUR) - max(a, hour)) / HOUR for a, b, _ in there))
    return out


def category(code):
    named = {30: "fishing", 31: "tug", 32: "tug", 52: "tug", 36: "yacht", 37: "yacht"}
    return "unknown" if code is None else named.get(code) or {6: "passenger", 7: "cargo", 8: "tanker"}.get(code // 10, "other")


def fleet_activity(rows):
    codes, out = {}, defaultdict(lambda: dict(ships=set(), port_hours=0.0, sea_hours=0.0, sea_km=0.0))
    for r, m in M.readable(rows):
        code = M.as_int(M.body(m, m["MessageType"], "Type")) if m["MessageType"] in ("ShipStaticData", "ExtendedClassBPositionReport") else None
        if code is not None:
            codes[M.as_int(M.meta(m, "MMSI"))] = code
    for ship, f in by_ship(rows).items():
        inside = {i for a, b in stays(f) for i in range(a + 1, b + 1)}
        for i in range(1, len(f)):
            for day in (f[i]["t"].strftime("%Y-%m-%d"), "all"):
                for kind in (category(codes.get(ship)), "all"):
                    cell = out[day, kind]
                    cell["ships"].add(ship)
                    cell["port_hours" if i in inside else "sea_hours"] += (f[i]["t"] - f[i - 1]["t"]) / HOUR
                    cell["sea_km"] += 0 if i in inside else km(f[i - 1], f[i])
    return {k: v | dict(n_ships=len(v["ships"])) for k, v in out.items()}
