"""Hand-derived cases for cleaning, casts, windows, joins and one full load
record. All rows are built here; values are made up for the tests."""

import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from venuekit.functions import casts
from venuekit.operators import cleanse, envelope, intervals
from venuekit.operators.export import export_records
from venuekit.operators.feeds import HEADER_COLUMNS, PART_COLUMNS, SETUP_COLUMNS

BS = "\\"


def test_cleaning_cases(spark):
    rows = [
        ("CHAMP", " SS8", None, "XSS8"),
        ("CHAMP", "SS8", None, "SS8"),
        ("ALPHA", " SS8", None, "SS8"),
        ("X", "A/B?", None, "A%B%"),
        ("X", "a" + BS * 2 + "b", None, "a%" + BS + "b"),
        ("X", None, "a" + BS + "b", "ab"),
        ("X", None, "a" + BS * 3 + "b", "a" + BS * 2 + "b"),
        ("X", None, "north\r\nwing", "northwing"),
        ("X", None, "[]", None),
        ("X", None, " (null) ", None),
        ("X", None, "(NULL)", "(NULL)"),
        ("X", None, "\tkeep tab ", "\tkeep tab"),
    ]
    df = spark.createDataFrame(rows, "propertycode string, functionroomid string, description string, want string")
    out = cleanse.clean_feed(df, ["propertycode", "functionroomid", "description"]).collect()
    for raw, got in zip(rows, out):
        value = got["functionroomid"] if raw[1] is not None else got["description"]
        assert value == raw[3], (raw, value)


def test_part_base_ids_are_stripped_not_overridden(spark):
    df = spark.createDataFrame([("CHAMP", " SS8", " SS8"), ("X", "R/1", "A/B?")],
                               "propertycode string, functionroomid string, basefunctionroomid string")
    out = cleanse.clean_feed(df, PART_COLUMNS).collect()
    assert [(r.functionroomid, r.basefunctionroomid) for r in out] == [("XSS8", "SS8"), ("R%1", "AB")]


def test_cast_cases(spark):
    cases = [(None, 0.0, None, None, None), ("1", 1.0, 1.0, 1, True), ("12.7", 12.7, 12.7, 12, None),
             ("-3.9", -3.9, -3.9, -3, None), ("1e2", 100.0, 100.0, None, None), ("1,200", None, None, None, None),
             ("Y", None, None, None, True), ("no", None, None, None, False), ("99999999999", 1e11, 1e11, None, None),
             (".5", 0.5, 0.5, 0, None), ("ten", None, None, None, None), ("maybe", None, None, None, None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "v string")
    out = df.select(casts.to_float_or_zero(F.col("v")).alias("a"), casts.to_float(F.col("v")).alias("b"),
                    casts.to_int(F.col("v")).alias("c"), casts.to_boolean(F.col("v")).alias("d")).collect()
    for case, row in zip(cases, out):
        for want, got in zip(case[1:], row):
            if isinstance(want, float):
                assert abs(got - want) <= abs(want) * 1e-6, (case, row)
            else:
                assert got == want, (case, row)


WINDOW_CASES = [
    ("AV", "2024-03-01 09:30:00", "2024-12-31",
     [("1900-01-01T00:00:00", "2024-02-29T23:59:59"), ("2025-01-01T00:00:00", "9999-12-31T23:59:59")], None),
    ("AV", "2024-03-01", "2099-12-31", [("1900-01-01T00:00:00", "2024-02-29T23:59:59")], None),
    ("AV", None, None, [("1900-01-01T00:00:00", "1899-12-31T23:59:59")], []),
    ("AV", None, "2024-12-31", [("1900-01-01T00:00:00", "2024-12-31T23:59:59")],
     [("2025-01-01T00:00:00", "9999-12-31T23:59:59")]),
    ("AV", "2024-03-01", "2099-12-31 00:00:00",
     [("1900-01-01T00:00:00", "2024-02-29T23:59:59"), ("2100-01-01T00:00:00", "9999-12-31T23:59:59")], None),
    ("OO", "2024-03-01 09:30:00", "2024-03-05 10:00:00", [("2024-03-01T09:30:00", "2024-03-05T23:59:59")], None),
    (None, None, None, [("1900-01-01T00:00:00", "9999-12-31T23:59:59")], None),
    ("OO", "01022024", "2024-03-05", [(None, "2024-03-05T23:59:59")], None),
    ("AV", "2024-03-01", "9999-12-31",
     [("1900-01-01T00:00:00", "2024-02-29T23:59:59"), (None, "9999-12-31T23:59:59")],
     [("1900-01-01T00:00:00", "2024-02-29T23:59:59")]),
]


def test_window_cases(spark):
    from venuekit.functions.dates import default_open_end, default_open_start
    df = spark.createDataFrame([(c[0], c[1], c[2]) for c in WINDOW_CASES],
                               "statusCode string, startdatetime string, enddatetime string")
    df = df.select("statusCode", default_open_start(F.col("startdatetime")).alias("startdatetime"),
                   default_open_end(F.col("enddatetime")).alias("enddatetime"))
    legacy = intervals.with_windows(df, "w").collect()
    strict = intervals.with_windows(df, "w", strict=True).collect()
    for case, lrow, srow in zip(WINDOW_CASES, legacy, strict):
        assert [tuple(w) for w in lrow["w"]] == case[3], (case, lrow)
        want_strict = case[3] if case[4] is None else case[4]
        assert [tuple(w) for w in srow["w"]] == want_strict, (case, srow)


def _feeds(spark, headers, parts, setups, run_id=1):
    def frame(rows, columns, path):
        df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
        return df.select(F.lit(run_id).cast("bigint").alias("run_id"), "*", F.lit(path).alias("feed_file"))
    return (frame(headers, HEADER_COLUMNS, "h"), frame(parts, PART_COLUMNS, "p"), frame(setups, SETUP_COLUMNS, "s"))


def _header(prop, room, **values):
    row = {c: None for c in HEADER_COLUMNS}
    row.update(propertycode=prop, functionroomid=room, **values)
    return tuple(row[c] for c in HEADER_COLUMNS)


def _settings(spark):
    return spark.createDataFrame([(1, "CHAMP,ALPHA,BRAVO", "u-1,u-2,u-3", "FULL,DELTA")],
                                 "run_id long, property_code string, uuid string, sync_type string")


def test_golden_record(spark):
    header = ("CHAMP", " SS8", "A/B", "<Main> hall", "(null)", "1200.5", "(null)", "n/a", "111.5", "", "", "10",
              "200", "12.7", "Available", "AV", "Y", "0", "2024-03-01", "2099-12-31")
    h, p, s = _feeds(spark, [header], [("CHAMP", " SS8", "B/1", "(null)")],
                     [("CHAMP", " SS8", "Theatre", "Rows", "180")])
    out = export_records(h, p, s, _settings(spark), "job label").collect()
    assert len(out) == 1
    r = out[0]
    assert (r.JSON_TYPE, r.SYNC_TYPE, r.PROPERTY_CODE, r.JSON_ID, r.STATUS, r.UUID, r.CREATE_ID) == (
        "F", "FULL", "CHAMP", "XSS8", "PENDING", "u-1", "job label")
    assert r.JSON_CONTENT == (
        '{"functionRoomId":"XSS8","abbreviation":"A%B","description":"Main hall","functionRoomName":"XSS8",'
        '"areaInSquareFeet":1200.5,"lengthInFeet":0.0,"arealnSquareMeters":111.5,"minimumOccupancy":10,'
        '"maximumOccupancy":200,"optimalOccupancy":12,"status":"Available","combinationFunctionRoom":true,'
        '"shareable":false,"functionRoomSetupTypes":[{"functionRoomSetupTypeName":"Theatre",'
        '"functionRoomSetupTypeDescription":"Rows","setUpTypeCapacity":180}],"functionRoomParts":'
        '[{"functionRoomId":"B1"}],"functionRoomOOO":[{"startDateTime":"1900-01-01T00:00:00",'
        '"endDateTime":"2024-02-29T23:59:59"}]}')


def test_join_cases(spark):
    headers = [_header("CHAMP", "R1"), _header("ALPHA", "R1"), _header("BRAVO", "R2"), _header("BRAVO", "R2"),
               _header("DELTA", None), _header("DELTA", "R9")]
    parts = [("CHAMP", "R1", "P1", None), ("ALPHA", "R1", "P2", None), ("BRAVO", "R2", "P3", None),
             ("BRAVO", "R2", "P3", None), ("BRAVO", "R2", "(null)", "(null)"), ("CHAMP", "R7", "P9", None)]
    h, p, s = _feeds(spark, headers, parts, [])
    s = s.limit(0)
    default = export_records(h, p, s, _settings(spark)).collect()
    assert len(default) == 6
    docs = {(r.PROPERTY_CODE, r.JSON_ID): json.loads(r.JSON_CONTENT) for r in default}
    assert docs[("CHAMP", "R1")]["functionRoomParts"] == [{"functionRoomId": "P1"}]
    assert docs[("ALPHA", "R1")]["functionRoomParts"] == [{"functionRoomId": "P2"}]
    assert docs[("BRAVO", "R2")]["functionRoomParts"] == [{}, {"functionRoomId": "P3"}, {"functionRoomId": "P3"}]
    assert "functionRoomParts" not in docs[("DELTA", "R9")]
    assert "functionRoomOOO" in docs[("DELTA", None)]
    unknown = {(r.PROPERTY_CODE, r.SYNC_TYPE, r.UUID) for r in default if r.PROPERTY_CODE in ("BRAVO", "DELTA")}
    assert unknown == {("BRAVO", "Unknown", "u-3"), ("DELTA", "Unknown", "Unknown")}

    legacy = export_records(h, p, s, _settings(spark), legacy=True).collect()
    counts = {}
    for r in legacy:
        counts[(r.PROPERTY_CODE, r.JSON_ID)] = counts.get((r.PROPERTY_CODE, r.JSON_ID), 0) + 1
    assert counts[("CHAMP", "R1")] == 2 and counts[("ALPHA", "R1")] == 2 and counts[("BRAVO", "R2")] == 4
    champ = [json.loads(r.JSON_CONTENT) for r in legacy if r.PROPERTY_CODE == "CHAMP"]
    assert all(d["functionRoomParts"] == [{"functionRoomId": "P1"}, {"functionRoomId": "P2"}] for d in champ)
    null_id = [json.loads(r.JSON_CONTENT) for r in legacy if r.PROPERTY_CODE == "DELTA" and r.JSON_ID is None]
    assert len(null_id) == 1 and "functionRoomOOO" not in null_id[0]


def test_run_parameters_repeated_code_keeps_other_settings(spark):
    s = spark.createDataFrame([(1, "A,A,B", "u1,u2,u3", "FULL"), (2, "A, B", "x", "DELTA,FULL")],
                              "run_id long, property_code string, uuid string, sync_type string")
    out = {(r.run_id, r.property_code): (r.uuid, r.sync_type) for r in envelope.run_parameters(s).collect()}
    assert out == {(1, "A"): ("u2", "FULL"), (1, "B"): ("u3", None), (2, "A"): ("x", "DELTA"),
                   (2, " B"): (None, "FULL")}


def test_connected_components_of_made_up_graphs(spark):
    import random

    from venuekit.operators import graph
    # made-up graphs: a long chain listed in shuffled order, a cycle, a star,
    # a self-loop and the same ids in another partition key
    rnd = random.Random(3)
    chain = [("A", f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    rnd.shuffle(chain)
    edges = chain + [("A", "c1", "c2"), ("A", "c2", "c3"), ("A", "c3", "c1"), ("A", "s0", "s1"), ("A", "s0", "s2"),
                     ("A", "s0", "s3"), ("A", "x", "x"), ("B", "n000", "n001"), ("B", "n005", "n001")]
    parent = {}

    def find(v):
        while parent.setdefault(v, v) != v:
            v = parent[v]
        return v

    for g, a, b in edges:
        if a != b:
            ra, rb = find((g, a)), find((g, b))
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    want = {v: find(v)[1] for v in list(parent)}
    df = spark.createDataFrame(edges, "g string, a string, b string")
    got = {(r.g, r.node): r.component for r in graph.connected_components(df).collect()}
    assert got == want


def test_reachability_of_made_up_graphs(spark):
    from collections import deque

    from venuekit.operators import graph
    # made-up directed graphs: a chain, a cycle, a diamond with a shortcut,
    # a self-loop and the same ids under another partition key
    edges = [("A", f"n{i:02d}", f"n{i + 1:02d}") for i in range(12)]
    edges += [("A", "c1", "c2"), ("A", "c2", "c3"), ("A", "c3", "c1"), ("A", "d0", "d1"), ("A", "d0", "d2"),
              ("A", "d1", "d3"), ("A", "d2", "d3"), ("A", "d3", "d4"), ("A", "d0", "d4"), ("A", "x", "x"),
              ("B", "n00", "n05"), ("B", "n05", "n00")]
    out = defaultdict(set)
    for g, a, b in edges:
        if a != b:
            out[(g, a)].add(b)
    want = {}
    for (g, src) in list(out):
        seen, queue = {src: 0}, deque([src])
        while queue:
            v = queue.popleft()
            for w in out.get((g, v), ()):
                if w not in seen:
                    seen[w] = seen[v] + 1
                    queue.append(w)
        for dst, d in seen.items():
            if dst != src:
                want[(g, src, dst)] = d
    df = spark.createDataFrame(edges, "g string, src string, dst string")
    got = {(r.g, r.src, r.dst): r.depth for r in graph.reachability(df).collect()}
    assert got == want


def test_legacy_joins_equal_the_export_when_ids_are_unique(spark):
    # made-up run: every room id occurs once, every row has its property
    headers = [_header("CHAMP", "R1", areainsquarefeet="100", statuscode="AV", startdatetime="2025-01-02",
                       enddatetime="2025-03-04"),
               _header("ALPHA", "R2", statuscode="OO", startdatetime="2025-02-01 10:00:00", enddatetime="2025-02-03"),
               _header("BRAVO", "R3", statuscode="AV")]
    parts = [("CHAMP", "R1", "R1a", None), ("ALPHA", "R2", "R3", "Third")]
    setups = [("BRAVO", "R3", "Theatre", "Rows", "120")]
    h, p, s = _feeds(spark, headers, parts, setups)
    standard = Counter(tuple(r) for r in export_records(h, p, s, _settings(spark)).collect())
    legacy = Counter(tuple(r) for r in export_records(h, p, s, _settings(spark), legacy=True).collect())
    assert standard == legacy and sum(standard.values()) == 3
