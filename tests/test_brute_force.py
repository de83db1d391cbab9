"""Jobs without a SQL statement, checked against plain-Python versions on
collected sf0.01 rows (or on bounds, for the sketches)."""

import datetime as dt
import hashlib
import json
import html
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from venuekit.plans import analytics, checks, export, feeds, rooms

SF = "sf0.01"


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/{SF}"


# ---------------------------------------------------------------- documents

ENTITY = re.compile(r"&(amp|lt|gt|quot|apos|nbsp|#[0-9]+|#[xX][0-9a-fA-F]+);")
NAMED = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'", "nbsp": " ", "#39": "'"}


def _entity(m):
    name = m.group(1)
    if name in NAMED:
        return NAMED[name]
    digits = name[2:] if name[1] in "xX" else name[1:]
    if name[1] in "xX":
        if len(digits.lstrip("0")) > 6:
            return m.group(0)
        cp = int(digits, 16)
    else:
        if len(digits) > 7:
            return m.group(0)
        cp = int(digits)
    if cp < 1 or cp > 0x10FFFF or 0xD800 <= cp <= 0xDFFF:
        return m.group(0)
    return chr(cp)


def py_parse(content, content_type):
    if content is None:
        return None
    if not (content_type or "").strip(" ").lower().startswith("text/html"):
        return content
    s = re.sub(r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>", "", content)
    s = re.sub(r"(?s)<!--.*?-->", "", s)
    s = re.sub(r"<[^>]*>", "", s)
    s = ENTITY.sub(_entity, s)
    return regex.sub(r"[\p{White_Space}]+", " ", s).strip(" ")


def py_embed(text, dims=64):
    if text is None:
        return None
    v = np.zeros(dims)
    for t in regex.findall(r"[\p{L}\p{N}]+", text.lower()):
        v[int(hashlib.md5(t.encode()).hexdigest()[:8], 16) % dims] += 1
    n = np.linalg.norm(v)
    return v / n if n > 0 else v


# ---------------------------------------------------------------- graphs

def _edges(spark, folder):
    rows = feeds.clean_parts(spark, folder).collect()
    return [(r.propertycode, r.functionRoomId, r.basefunctionroomid) for r in rows
            if r.propertycode is not None and r.functionRoomId is not None and r.basefunctionroomid is not None]


def test_combination_groups(spark, folder):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    linked = set()
    for p, a, b in _edges(spark, folder):
        if a != b:
            linked.update([(p, a), (p, b)])
            ra, rb = find((p, a)), find((p, b))
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for n in linked:
        comps[find(n)].append(n)
    want = {}
    for members in comps.values():
        gid = min(m[1] for m in members)
        for m in members:
            want[m] = (gid, len(members))
    got = {(r.propertycode, r.functionRoomId): (r.group_id, r.size)
           for r in analytics.combination_groups(spark, folder).collect()}
    assert got == want


def test_part_closure(spark, folder):
    succ = defaultdict(set)
    for p, a, b in _edges(spark, folder):
        if a != b:
            succ[(p, a)].add(b)
    want = {}
    for (p, a) in list(succ):
        depth, frontier, seen = 0, {a}, {a}
        while frontier:
            depth += 1
            nxt = set()
            for x in frontier:
                for y in succ.get((p, x), ()):
                    if y not in seen:
                        seen.add(y)
                        nxt.add(y)
                        want[(p, a, y)] = depth
            frontier = nxt
    got = {(r.propertycode, r.functionRoomId, r.member): r.depth for r in analytics.part_closure(spark, folder).collect()}
    assert got == want


# ---------------------------------------------------------------- room state

def _typed(spark, folder):
    return [r.asDict() for r in feeds.conform_headers(spark, folder).collect()]


STATE = ["abbreviation", "description", "functionRoomName", "areaInSquareFeet", "lengthInFeet", "widthInFeet",
         "arealnSquareMeters", "lengthInMeters", "widthInMeters", "minimumOccupancy", "maximumOccupancy",
         "optimalOccupancy", "status", "statusCode", "combinationFunctionRoom", "shareable", "startdatetime",
         "enddatetime"]


def _key(v):
    """Sort key with NULL smallest."""
    return tuple((0,) if x is None else (1, x) for x in v)


def test_room_history(spark, folder):
    per = defaultdict(dict)
    for r in _typed(spark, folder):
        if r["propertycode"] is None or r["functionRoomId"] is None:
            continue
        state = tuple(r[c] for c in STATE)
        k = (r["propertycode"], r["functionRoomId"])
        old = per[k].get(r["extracted_at"])
        if old is None or _key(state) > _key(old):
            per[k][r["extracted_at"]] = state
    want = {}
    for k, ext in per.items():
        versions, prev = [], None
        for t in sorted(ext):
            if prev is None or ext[t] != prev:
                versions.append((t, ext[t]))
            prev = ext[t]
        for i, (t, s) in enumerate(versions):
            nxt = versions[i + 1][0] if i + 1 < len(versions) else None
            want[(k[0], k[1], i + 1)] = (t, nxt, s[STATE.index("status")], s[STATE.index("maximumOccupancy")],
                                         s[STATE.index("areaInSquareFeet")])
    got = {(r.propertycode, r.functionRoomId, r.version): (r.valid_from, r.valid_to, r.status, r.maximumOccupancy,
                                                           r.areaInSquareFeet)
           for r in rooms.room_history(spark, folder).collect()}
    assert got == want


def _records(spark, folder):
    recs = [r.asDict() for r in rooms.export_with_extraction(spark, folder).collect()]
    return [r for r in recs if r["PROPERTY_CODE"] is not None and r["JSON_ID"] is not None]


def test_delta_export(spark, folder):
    recs = _records(spark, folder)
    runs = defaultdict(dict)
    for r in recs:
        runs[(r["PROPERTY_CODE"], r["JSON_ID"])].setdefault((r["extracted_at"], r["RUN_ID"]), set()).add(
            r["JSON_CONTENT"])
    want = set()
    for (p, j), by_run in runs.items():
        prev = None
        for key in sorted(by_run):
            for c in by_run[key]:
                if prev is None:
                    want.add((key[1], p, j, "new", c))
                elif c not in prev:
                    want.add((key[1], p, j, "changed", c))
            prev = by_run[key]
    got = [tuple(r) for r in rooms.delta_export(spark, folder).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want


def test_export_load_merge_is_latest_and_idempotent(spark, folder, tmp_path_factory):
    from venuekit.sources.scratch import fresh_folder
    recs = _records(spark, folder)
    best = {}
    for r in recs:
        k = (r["PROPERTY_CODE"], r["JSON_ID"])
        o = (r["extracted_at"], r["RUN_ID"], r["JSON_CONTENT"])
        if k not in best or o > best[k][0]:
            best[k] = (o, r)
    want = {k: (v[1]["RUN_ID"], v[1]["JSON_CONTENT"], v[1]["UUID"]) for k, v in best.items()}
    table = fresh_folder(spark, "test_merge")
    first = {(r.PROPERTY_CODE, r.JSON_ID): (r.RUN_ID, r.JSON_CONTENT, r.UUID)
             for r in rooms.export_load_merge(spark, folder, table=table).collect()}
    again = {(r.PROPERTY_CODE, r.JSON_ID): (r.RUN_ID, r.JSON_CONTENT, r.UUID)
             for r in rooms.export_load_merge(spark, folder, table=table).collect()}
    assert first == want
    assert again == want


def test_room_changes(spark, folder):
    params = {(r.run_id, r.property_code): r.sync_type for r in export.run_parameters(spark, folder).collect()}
    runs = {r.header_path: r.run_id for r in spark.read.parquet(f"{folder}/run_settings.parquet").collect()}
    ext = defaultdict(dict)
    for r in _typed(spark, folder):
        rid = runs.get(r["feed_file"])
        if rid is None or r["propertycode"] is None or r["functionRoomId"] is None:
            continue
        if params.get((rid, r["propertycode"])) != "FULL":
            continue
        state = tuple(r[c] for c in STATE)
        rooms_at = ext[r["propertycode"]].setdefault(r["extracted_at"], {})
        old = rooms_at.get(r["functionRoomId"])
        if old is None or _key(state) > _key(old):
            rooms_at[r["functionRoomId"]] = state
    want = set()
    for p, by_time in ext.items():
        times = sorted(by_time)
        for a, b in zip(times, times[1:]):
            before, after = by_time[a], by_time[b]
            for room in after.keys() - before.keys():
                want.add((p, b, room, "added"))
            for room in before.keys() - after.keys():
                want.add((p, b, room, "removed"))
            for room in after.keys() & before.keys():
                if after[room] != before[room]:
                    want.add((p, b, room, "changed"))
    got = {tuple(r) for r in rooms.room_changes(spark, folder).collect()}
    assert got == want


def test_json_roundtrip(spark, folder):
    for r in rooms.json_roundtrip_check(spark, folder).collect():
        assert r.parse_failures == 0 and r.mismatches == 0


# ---------------------------------------------------------------- windows over time

def _day(text):
    m = re.match(r"^(\d{4})-(\d{2})-(\d{2})", text or "")
    if not m:
        return None
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def _ts(text):
    if text is None:
        return None
    for fmt in ("%Y-%m-%dT%H:%M:%S", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    return None


def py_strict_windows(code, s, e):
    MIN, MAX = "1900-01-01T00:00:00", "9999-12-31T23:59:59"
    av = code == "AV"
    sd, ed = _day(s), _day(e)

    def end_of(d):
        return None if d is None else f"{d.isoformat()}T23:59:59"

    def before():
        return (MIN, end_of(sd - dt.timedelta(days=1)) if sd else None)

    def after():
        if ed is None:
            return [(None, MAX)]
        if ed.year == 9999 and ed.month == 12 and ed.day == 31:
            return []
        return [(f"{(ed + dt.timedelta(days=1)).isoformat()}T00:00:00", MAX)]

    if av and s == MIN and e == MAX:
        return []
    if av and s == MIN:
        return after()
    if av and e != MAX:
        return [before()] + after()
    if av:
        return [before()]
    st = _ts(s)
    return [(st.strftime("%Y-%m-%dT%H:%M:%S") if st else None, end_of(ed))]


def test_outage_days_and_daily_counts(spark, folder):
    first, last = analytics.HORIZON
    cur = rooms.current_rooms(spark, folder).collect()
    want = set()
    for r in cur:
        for ws, we in py_strict_windows(r.statusCode, r.startdatetime, r.enddatetime):
            s, e = _ts(ws), _ts(we)
            if s is None or e is None or s > e:
                continue
            d = max(s.date(), first)
            while d <= min(e.date(), last):
                want.add((r.propertycode, r.functionRoomId, d))
                d += dt.timedelta(days=1)
    got = [tuple(r) for r in analytics.outage_days(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    totals = Counter(r.propertycode for r in cur)
    busy = Counter((p, d) for p, _, d in want)
    daily = {(r.propertycode, r.day): (r.rooms, r.unavailable) for r in
             analytics.unavailable_rooms_daily(spark, folder).collect()}
    days = (last - first).days + 1
    assert len(daily) == len(totals) * days
    for (p, d), (n, u) in daily.items():
        assert n == totals[p] and u == busy[(p, d)]


def test_late_feed_files(spark, folder):
    rows = feeds.clean_headers(spark, folder).collect()
    raw = {r.feed_file: (r.extracted_at, r.loaded_at) for r in
           spark.read.parquet(f"{folder}/room_headers.parquet").select("feed_file", "extracted_at", "loaded_at").collect()}
    props = defaultdict(set)
    for r in rows:
        if r.propertycode is not None:
            props[r.feed_file].add(r.propertycode)
    want = {}
    for f, pf in props.items():
        fe, fl = raw[f]
        over = {g for g, pg in props.items() if g != f and pf & pg and raw[g][0] > fe and raw[g][1] < fl}
        if over:
            want[f] = (int((fl - fe).total_seconds()), len(over))
    got = {r.feed_file: (r.lag_seconds, r.overtaken_by) for r in checks.late_feed_files(spark, folder).collect()}
    assert got == want


# ---------------------------------------------------------------- sketches

def test_approx_distinct_rooms(spark, folder):
    exact = defaultdict(set)
    for r in feeds.clean_headers(spark, folder).collect():
        if r.propertycode is not None and r.functionroomid is not None:
            exact[r.propertycode].add(r.functionroomid)
    got = {r.propertycode: r.rooms for r in analytics.approx_distinct_rooms(spark, folder).collect()}
    assert set(got) == set(exact)
    for p, ids in exact.items():
        n = len(ids)
        assert abs(got[p] - n) <= (0.05 * n if n >= 1000 else 50)


def test_approx_capacity_quantiles(spark, folder):
    from venuekit.plans import nesting
    caps = defaultdict(list)
    for r in nesting.struct_setups(spark, folder).collect():
        if r.functionRoomSetupTypeName is not None and r.setUpTypeCapacity is not None:
            caps[r.functionRoomSetupTypeName.strip(" ").lower()].append(r.setUpTypeCapacity)
    got = {r.setup: r for r in analytics.approx_capacity_quantiles(spark, folder).collect()}
    assert set(got) == set(caps)
    for s, values in caps.items():
        values.sort()
        n = len(values)
        assert got[s].n == n
        for q, v in ((0.5, got[s].p50), (0.9, got[s].p90)):
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target + 1 and hi + 0.01 * n >= target, (s, q, v, lo, hi, n)


def test_approx_top_setup_names(spark, folder):
    from venuekit.plans import nesting
    names = Counter(r.functionRoomSetupTypeName.strip(" ").lower() for r in nesting.struct_setups(spark, folder).collect()
                    if r.functionRoomSetupTypeName is not None)
    n = sum(names.values())
    got = {r.setup: r["count"] for r in analytics.approx_top_setup_names(spark, folder).collect()}
    assert {s for s, c in names.items() if c >= 0.01 * n} <= set(got)
    assert all(names[s] >= 0.005 * n and abs(c - names[s]) <= 0.001 * n for s, c in got.items())


# ---------------------------------------------------------------- checks

def test_feed_quarantine_reasons_follow_the_rules(spark, folder):
    got = checks.feed_quarantine(spark, folder).collect()
    assert len(got) == spark.read.parquet(f"{folder}/room_headers.parquet").count()
    order = ["no_property", "no_room", "bad_number", "bad_flag", "bad_date", "end_before_start"]
    for r in got:
        assert r.valid == (r.reasons is None)
        if r.reasons:
            parts = r.reasons.split(",")
            assert parts == sorted(parts, key=order.index) and len(set(parts)) == len(parts)
            assert ("no_property" in parts) == (r.propertycode is None)
            assert ("no_room" in parts) == (r.functionroomid is None)


def test_feed_profile_counts(spark, folder):
    raw = spark.read.parquet(f"{folder}/room_headers.parquet").collect()
    per_file = Counter(r.feed_file for r in raw)
    nulls = Counter((r.feed_file, c) for r in raw for c in ("description", "startdatetime") if r[c] is None)
    prof = {(r.feed_file, r.column_name): r for r in checks.feed_profile(spark, folder).collect()}
    assert len(prof) == 20 * len(per_file)
    for (f, c), r in prof.items():
        assert r.rows == per_file[f]
        if c in ("description", "startdatetime"):
            assert r.raw_null == nulls[(f, c)]
        if c in ("description", "status", "startdatetime"):
            assert r.failed == 0


def test_run_parameter_issues(spark, folder):
    settings = spark.read.parquet(f"{folder}/run_settings.parquet").collect()
    got = {r.run_id: r for r in checks.run_parameter_issues(spark, folder).collect()}
    assert set(got) == {s.run_id for s in settings}
    for s in settings:
        codes, uuids, syncs = (s.property_code.split(","), s.uuid.split(","), s.sync_type.split(","))
        r = got[s.run_id]
        assert (r.n_codes, r.n_uuids, r.n_sync) == (len(codes), len(uuids), len(syncs))
        assert r.repeated_codes == sum(1 for c, k in Counter(codes).items() if k > 1)
        assert r.spaced == any(x != x.strip(" ") for x in codes + uuids + syncs)


def test_room_export_strict(spark, folder):
    strict = export.room_export_strict(spark, folder).collect()
    plain = export.all_run_records(spark, folder).collect()

    def without_windows(r):
        doc = json.loads(r.JSON_CONTENT)
        windows = doc.pop("functionRoomOOO", None)
        rest = tuple(v for k, v in r.asDict().items() if k != "JSON_CONTENT")
        return (*rest, json.dumps(doc, sort_keys=True)), windows

    assert Counter(without_windows(r)[0] for r in strict) == Counter(without_windows(r)[0] for r in plain)
    typed = feeds.conform_headers(spark, folder).collect()
    want = Counter((r.propertycode, r.functionRoomId,
                    json.dumps([{k: v for k, v in zip(("startDateTime", "endDateTime"), w) if v is not None}
                                for w in py_strict_windows(r.statusCode, r.startdatetime, r.enddatetime)]))
                   for r in typed)
    got = Counter((r.PROPERTY_CODE, r.JSON_ID, json.dumps(without_windows(r)[1])) for r in strict)
    assert got == want


def test_late_feed_files_with_files_landing_before_extraction(spark, tmp_path):
    from venuekit.operators.feeds import HEADER_COLUMNS
    # made-up header files: hand-picked overlaps, then random files of which
    # about a third are stamped as landing before their extraction
    t = dt.datetime
    files = [("f", "A", t(2025, 1, 1), t(2025, 1, 10)), ("g1", "A", t(2025, 1, 20), t(2024, 12, 30)),
             ("g2", "A", t(2025, 1, 25), t(2025, 1, 5)), ("g3", "A", t(2025, 1, 12), t(2025, 1, 11)),
             ("g4", "A", t(2025, 1, 3), t(2025, 1, 4)), ("f2", "A", t(2025, 2, 10), t(2025, 2, 1)),
             ("g5", "A", t(2025, 2, 11), t(2025, 1, 31)), ("g6", "B", t(2025, 1, 20), t(2024, 12, 30)),
             ("h", "C", t(2025, 3, 1, 10), t(2025, 3, 1, 12)), ("h1", "C", t(2025, 3, 1, 11), t(2025, 3, 1, 11, 30)),
             ("h2", "C", t(2025, 3, 1, 13), t(2025, 3, 1, 11))]
    rng = np.random.default_rng(7)
    for i in range(60):
        e = t(2025, 4, 1) + dt.timedelta(hours=int(rng.integers(0, 24 * 40)))
        lag = dt.timedelta(hours=int(rng.integers(-24 * 6, 24 * 9)))
        files.append((f"r{i}", "D" if i % 2 else " D", e, e + lag))
    rows = [tuple([p] + [f"room-{i}"] + [None] * (len(HEADER_COLUMNS) - 2) + [name, e, l])
            for name, p, e, l in files for i in range(2)]
    schema = ", ".join([f"{c} string" for c in HEADER_COLUMNS]
                       + ["feed_file string", "extracted_at timestamp_ntz", "loaded_at timestamp_ntz"])
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "room_headers.parquet"))

    want = {}
    for fn, fp, fe, fl in files:
        n = sum(1 for gn, gp, ge, gl in files
                if gp.strip() == fp.strip() and gn != fn and ge > fe and gl < fl)
        if n:
            want[fn] = (fe, fl, int((fl - fe).total_seconds()), n)
    got = {r.feed_file: (r.extracted_at, r.loaded_at, r.lag_seconds, r.overtaken_by)
           for r in checks.late_feed_files(spark, str(tmp_path)).collect()}
    assert got == want
    assert {"f", "f2", "h"} <= set(got)


def test_room_history_merged_in_two_loads_equals_one_load(spark, folder, tmp_path):
    headers = spark.read.parquet(f"{folder}/room_headers.parquet")
    cut = headers.select(F.percentile_approx("loaded_at", 0.6).alias("t")).first()["t"]
    for name, part in (("early", headers.where(F.col("loaded_at") <= cut)),
                       ("late", headers.where(F.col("loaded_at") > cut))):
        part.write.parquet(str(tmp_path / name / "room_headers.parquet"))
    table = str(tmp_path / "history")
    rooms.room_history(spark, str(tmp_path / "early"), table=table)
    merged = rooms.room_history(spark, str(tmp_path / "late"), table=table)
    once = rooms.room_history(spark, folder, table=str(tmp_path / "once"))
    assert Counter(tuple(r) for r in merged.collect()) == Counter(tuple(r) for r in once.collect())


def test_export_volume_by_property(spark, folder):
    recs = rooms.export_with_extraction(spark, folder).collect()
    want = defaultdict(lambda: [0, 0])
    for r in recs:
        k = (r.PROPERTY_CODE, r.extracted_at.date().replace(day=1))
        want[k][0] += 1
        want[k][1] += len(r.JSON_CONTENT.encode("utf-8"))
    got = {(r.PROPERTY_CODE, r.month): [r.records, r.bytes]
           for r in rooms.export_volume_by_property(spark, folder).collect()}
    assert got == dict(want)


def test_pipeline_steps_agree(spark, folder):
    from venuekit.plans import nesting, windows
    key = lambda r, a, b, c: (r[a], r[b], r[c])
    docs = Counter((*key(r, "run_id", "propertycode", "functionRoomId"), r.json)
                   for r in export.json_document(spark, folder).collect())
    env = Counter((*key(r, "run_id", "propertycode", "functionRoomId"), r.json_blob)
                  for r in export.build_envelope(spark, folder).collect())
    load = Counter((*key(r, "run_id", "PROPERTY_CODE", "JSON_ID"), r.JSON_CONTENT)
                   for r in export.rename_for_load(spark, folder).collect())
    assert docs == env == load
    headers = spark.read.parquet(f"{folder}/room_headers.parquet").count()
    assert nesting.consolidate(spark, folder).count() == headers == sum(load.values())
    attached = Counter((r.feed_file, r.propertycode, r.functionRoomId, w.get("startDateTime"), w.get("endDateTime"))
                       for r in windows.attach_outages(spark, folder).collect() for w in json.loads(r.windows))
    exploded = Counter((r.feed_file, r.propertycode, r.functionRoomId, r.startDateTime, r.endDateTime)
                       for r in windows.outage_windows(spark, folder).collect())
    assert attached == exploded
