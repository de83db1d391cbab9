"""DuckDB statements that state, independently of the Spark code, what jobs
return. They read the landed tables registered as views under their names
(room_headers, room_parts, room_setups, run_settings, source_docs) and are
used by the tests to compare whole results.

The statements are written from the rules, not from the Spark plans: casts use
DuckDB's own parsers behind the same text patterns, integer truncation goes
through a double, and JSON arrays are built element by element.
"""

from venuekit.functions.casts import DECIMAL, FALSE_WORDS, NUMBER, TRUE_WORDS
from venuekit.functions.dates import MAX_BOUND, MIN_BOUND
from venuekit.operators.feeds import HEADER_COLUMNS
from venuekit.plans.analytics import HORIZON

_UNSAFE = r"\\(\\*)|[{}\[\]|;<>?/^]"
_KEYS = ("functionroomid", "abbreviation")


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _words(words) -> str:
    return ", ".join(_q(w) for w in words)


def clean(col: str, key: bool = False, override: bool = False) -> str:
    """Fully cleaned value of a raw column (the raw tenant is ``raw_pc``)."""
    v = col
    if override:
        v = f"CASE WHEN raw_pc = 'CHAMP' AND {col} = ' SS8' THEN 'XSS8' ELSE {col} END"
    v = f"replace(replace({v}, chr(13), ''), chr(10), '')"
    v = f"regexp_replace({v}, {_q(_UNSAFE)}, {_q(('%' if key else '') + chr(92) + '1')}, 'g')"
    v = f"trim({v}, ' ')"
    return f"CASE WHEN {v} IN ('', '(null)') THEN NULL ELSE {v} END"


def to_float(v: str) -> str:
    return f"CASE WHEN regexp_full_match({v}, {_q(NUMBER)}) THEN TRY_CAST({v} AS FLOAT) END"


def to_int(v: str) -> str:
    return (f"CASE WHEN regexp_full_match({v}, {_q(DECIMAL)}) "
            f"THEN TRY_CAST(trunc(TRY_CAST({v} AS DOUBLE)) AS INTEGER) END")


def to_bool(v: str) -> str:
    return (f"CASE WHEN lower({v}) IN ({_words(TRUE_WORDS)}) THEN TRUE "
            f"WHEN lower({v}) IN ({_words(FALSE_WORDS)}) THEN FALSE END")


def lead_date(v: str) -> str:
    return (f"CASE WHEN regexp_matches({v}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST(substr({v}, 1, 10) AS DATE) END")


def at_time(d: str, hms: str) -> str:
    return f"CASE WHEN year({d}) <= 9999 THEN strftime({d}, '%Y-%m-%d') || 'T{hms}' END"


def render_ts(v: str) -> str:
    ts = f"TRY_CAST({v} AS TIMESTAMP)"
    return f"CASE WHEN year({ts}) BETWEEN 1 AND 9999 THEN strftime({ts}, '%Y-%m-%dT%H:%M:%S') END"


def _header_clean_select() -> str:
    cols = [f"{clean(c, c in _KEYS, c in _KEYS)} AS {c}" for c in HEADER_COLUMNS]
    return ("SELECT feed_file, extracted_at, loaded_at, " + ", ".join(cols)
            + " FROM (SELECT *, propertycode AS raw_pc FROM room_headers)")


CLEAN_HEADERS_CTE = f"ch AS ({_header_clean_select()})"

_TYPED = f"""SELECT feed_file, extracted_at, loaded_at,
  propertycode, functionroomid AS functionRoomId, abbreviation, description,
  coalesce(functionroomname, functionroomid) AS functionRoomName,
  {to_float("coalesce(areainsquarefeet, '0')")} AS areaInSquareFeet,
  {to_float("coalesce(lengthinfeet, '0')")} AS lengthInFeet,
  {to_float("coalesce(widthinfeet, '0')")} AS widthInFeet,
  {to_float("areainsquaremeters")} AS arealnSquareMeters,
  {to_float("lengthinmeters")} AS lengthInMeters,
  {to_float("widthinmeters")} AS widthInMeters,
  {to_int("minimumoccupancy")} AS minimumOccupancy,
  {to_int("maxmumoccupancy")} AS maximumOccupancy,
  {to_int("optimaloccupancy")} AS optimalOccupancy,
  status, statuscode AS statusCode,
  {to_bool("combinationfunctionroom")} AS combinationFunctionRoom,
  {to_bool("shareable")} AS shareable,
  coalesce(startdatetime, {_q(MIN_BOUND)}) AS startdatetime,
  CASE WHEN enddatetime IS NULL OR enddatetime IN ('2099-12-31', '2199-12-31') THEN {_q(MAX_BOUND)}
       ELSE enddatetime END AS enddatetime
FROM ch"""

TYPED_CTE = f"{CLEAN_HEADERS_CTE}, th AS ({_TYPED})"

CLEAN_PARTS_CTE = ("cp AS (SELECT feed_file, " + clean("propertycode") + " AS propertycode, "
                   + clean("functionroomid", True, True) + " AS functionRoomId, "
                   + clean("basefunctionroomid") + " AS basefunctionroomid, "
                   + clean("basefunctionroomname") + " AS basefunctionroomname "
                   + "FROM (SELECT *, propertycode AS raw_pc FROM room_parts))")

CLEAN_SETUPS_CTE = ("cs AS (SELECT feed_file, " + clean("propertycode") + " AS propertycode, "
                    + clean("functionroomid", True, True) + " AS functionRoomId, "
                    + clean("functionroomsetuptypename") + " AS functionroomsetuptypename, "
                    + clean("functionroomdescription") + " AS functionroomdescription, "
                    + clean("setuptypecapacity") + " AS setuptypecapacity "
                    + "FROM (SELECT *, propertycode AS raw_pc FROM room_setups))")

OVERRIDE_VALUES = """SELECT feed_file, propertycode,
  CASE WHEN propertycode = 'CHAMP' AND functionroomid = ' SS8' THEN 'XSS8' ELSE functionroomid END AS functionroomid,
  CASE WHEN propertycode = 'CHAMP' AND abbreviation = ' SS8' THEN 'XSS8' ELSE abbreviation END AS abbreviation
FROM room_headers"""

STRIP_LINE_BREAKS = """SELECT feed_file,
  replace(replace(propertycode, chr(13), ''), chr(10), '') AS propertycode,
  replace(replace(functionroomid, chr(13), ''), chr(10), '') AS functionroomid,
  replace(replace(description, chr(13), ''), chr(10), '') AS description
FROM room_headers"""

MASK_KEY_CHARS = (f"SELECT feed_file, regexp_replace(functionroomid, {_q(_UNSAFE)}, '%\\1', 'g') AS functionroomid, "
                  f"regexp_replace(abbreviation, {_q(_UNSAFE)}, '%\\1', 'g') AS abbreviation FROM room_headers")

STRIP_UNSAFE_CHARS = ("SELECT feed_file, "
                      + ", ".join(f"regexp_replace({c}, {_q(_UNSAFE)}, '\\1', 'g') AS {c}"
                                  for c in ("description", "functionroomname", "startdatetime"))
                      + " FROM room_headers")

TRIM_COLUMNS = ("SELECT feed_file, " + ", ".join(f"trim({c}, ' ') AS {c}" for c in
                                                 ("propertycode", "functionroomid", "description", "statuscode"))
                + " FROM room_headers")

NULLIFY_PLACEHOLDERS = ("SELECT feed_file, " + ", ".join(
    f"CASE WHEN trim({c}, ' ') IN ('', '(null)') THEN NULL ELSE {c} END AS {c}"
    for c in ("description", "functionroomname", "startdatetime", "enddatetime")) + " FROM room_headers")

CLEAN_HEADERS = (f"WITH {CLEAN_HEADERS_CTE} SELECT feed_file, propertycode, functionroomid, abbreviation, "
                 "description, functionroomname, areainsquarefeet, statuscode, startdatetime, enddatetime FROM ch")

CLEAN_PARTS = f"WITH {CLEAN_PARTS_CTE} SELECT * FROM cp"
CLEAN_SETUPS = f"WITH {CLEAN_SETUPS_CTE} SELECT * FROM cs"

CONFORM_HEADERS = f"""WITH {TYPED_CTE}
SELECT feed_file, propertycode, functionRoomId, abbreviation, description, functionRoomName,
  areaInSquareFeet, lengthInFeet, widthInFeet, arealnSquareMeters, lengthInMeters, widthInMeters,
  minimumOccupancy, maximumOccupancy, optimalOccupancy, status, statusCode, combinationFunctionRoom,
  shareable, startdatetime, enddatetime, extracted_at FROM th"""

FALLBACK_VALUE = f"WITH {TYPED_CTE} SELECT feed_file, functionRoomId, functionRoomName FROM th"
CAST_FLOAT_DEFAULT = f"WITH {TYPED_CTE} SELECT feed_file, areaInSquareFeet, lengthInFeet, widthInFeet FROM th"
CAST_FLOAT = f"WITH {TYPED_CTE} SELECT feed_file, arealnSquareMeters, lengthInMeters, widthInMeters FROM th"
CAST_INT = f"WITH {TYPED_CTE} SELECT feed_file, minimumOccupancy, maximumOccupancy, optimalOccupancy FROM th"
CAST_BOOLEAN = f"WITH {TYPED_CTE} SELECT feed_file, combinationFunctionRoom, shareable FROM th"
DEFAULT_OPEN_START = f"WITH {TYPED_CTE} SELECT feed_file, startdatetime FROM th"
DEFAULT_OPEN_END = f"WITH {TYPED_CTE} SELECT feed_file, enddatetime FROM th"
DROP_VALIDITY = f"WITH {TYPED_CTE} SELECT feed_file, propertycode, functionRoomId, status FROM th"

PROJECT_PARTS = ("SELECT propertycode, functionroomid AS functionRoomId, basefunctionroomid, basefunctionroomname "
                 "FROM room_parts")
PROJECT_SETUPS = ("SELECT propertycode, functionroomid AS functionRoomId, functionroomsetuptypename, "
                  "functionroomdescription, setuptypecapacity FROM room_setups")

_S, _E = "startdatetime", "enddatetime"
_BRANCH = (f"CASE WHEN coalesce(statusCode = 'AV' AND {_S} <> {_q(MIN_BOUND)} AND {_E} <> {_q(MAX_BOUND)}, false) "
           f"THEN 1 WHEN coalesce(statusCode = 'AV' AND {_E} = {_q(MAX_BOUND)}, false) THEN 2 ELSE 3 END")
WINDOW_CTE = f"{TYPED_CTE}, wb AS (SELECT *, {_BRANCH} AS br FROM th)"
_BEFORE_END = at_time(f"({lead_date(_S)}) - 1", "23:59:59")
_AFTER_START = at_time(f"({lead_date(_E)}) + 1", "00:00:00")
_OWN_END = at_time(lead_date(_E), "23:59:59")
_K = "feed_file, propertycode, functionRoomId"

OUTAGE_WINDOWS = f"""WITH {WINDOW_CTE}
SELECT {_K}, 0 AS n, {_q(MIN_BOUND)} AS startDateTime, {_BEFORE_END} AS endDateTime FROM wb WHERE br IN (1, 2)
UNION ALL SELECT {_K}, 1, {_AFTER_START}, {_q(MAX_BOUND)} FROM wb WHERE br = 1
UNION ALL SELECT {_K}, 0, {render_ts(_S)}, {_OWN_END} FROM wb WHERE br = 3"""

OUTAGE_BOUNDED = f"""WITH {WINDOW_CTE}
SELECT {_K}, 0 AS n, {_q(MIN_BOUND)} AS startDateTime, {_BEFORE_END} AS endDateTime FROM wb WHERE br = 1
UNION ALL SELECT {_K}, 1, {_AFTER_START}, {_q(MAX_BOUND)} FROM wb WHERE br = 1"""

OUTAGE_OPEN_ENDED = (f"WITH {WINDOW_CTE} SELECT {_K}, {_q(MIN_BOUND)} AS startDateTime, {_BEFORE_END} AS endDateTime "
                     "FROM wb WHERE br = 2")

OUTAGE_PASSTHROUGH = (f"WITH {WINDOW_CTE} SELECT {_K}, {render_ts(_S)} AS startDateTime, {_OWN_END} AS endDateTime "
                      "FROM wb WHERE br = 3")

_AV = "coalesce(statusCode = 'AV', false)"
_BEYOND = f"coalesce(year(({lead_date(_E)}) + 1) > 9999, false)"


def strict_windows_cte(source: str) -> str:
    """CTEs s (rows of ``source`` with their rule) and sw (their strict
    windows: feed_file, propertycode, functionRoomId, n, startDateTime,
    endDateTime)."""
    return f"""s AS (SELECT *,
  CASE WHEN {_AV} AND {_S} = {_q(MIN_BOUND)} AND {_E} = {_q(MAX_BOUND)} THEN 0
       WHEN {_AV} AND {_S} = {_q(MIN_BOUND)} THEN 4
       WHEN {_AV} AND {_E} <> {_q(MAX_BOUND)} THEN 1
       WHEN {_AV} THEN 2 ELSE 3 END AS br FROM {source}),
sw AS (
SELECT {_K}, 0 AS n, {_q(MIN_BOUND)} AS startDateTime, {_BEFORE_END} AS endDateTime FROM s WHERE br IN (1, 2)
UNION ALL SELECT {_K}, 1, {_AFTER_START}, {_q(MAX_BOUND)} FROM s WHERE br = 1 AND NOT {_BEYOND}
UNION ALL SELECT {_K}, 0, {_AFTER_START}, {_q(MAX_BOUND)} FROM s WHERE br = 4 AND NOT {_BEYOND}
UNION ALL SELECT {_K}, 0, {render_ts(_S)}, {_OWN_END} FROM s WHERE br = 3)"""


OUTAGE_WINDOWS_STRICT = f"WITH {TYPED_CTE}, {strict_windows_cte('th')} SELECT * FROM sw"

STRUCT_PARTS = (f"WITH {CLEAN_PARTS_CTE} SELECT feed_file, propertycode, functionRoomId, "
                "basefunctionroomid AS part_id, basefunctionroomname AS part_name FROM cp")

STRUCT_SETUPS = (f"WITH {CLEAN_SETUPS_CTE} SELECT feed_file, propertycode, functionRoomId, "
                 "functionroomsetuptypename AS functionRoomSetupTypeName, "
                 "functionroomdescription AS functionRoomSetupTypeDescription, "
                 f"{to_int('setuptypecapacity')} AS setUpTypeCapacity FROM cs")

_PART_JSON = "json_merge_patch('{}', to_json({'functionRoomId': basefunctionroomid, 'functionRoomName': basefunctionroomname}))"
_SETUP_JSON = ("json_merge_patch('{}', to_json({'functionRoomSetupTypeName': functionroomsetuptypename, "
               "'functionRoomSetupTypeDescription': functionroomdescription, 'setUpTypeCapacity': cap}))")

PART_ARRAYS_CTE = f"""{CLEAN_PARTS_CTE}, pa AS (
  SELECT r.run_id, cp.propertycode, cp.functionRoomId, count(*) AS n_parts,
    '[' || string_agg({_PART_JSON}, ',' ORDER BY basefunctionroomid NULLS FIRST, basefunctionroomname NULLS FIRST)
    || ']' AS parts
  FROM cp JOIN run_settings r ON cp.feed_file = r.parts_path
  WHERE cp.functionRoomId IS NOT NULL GROUP BY ALL)"""

SETUP_ARRAYS_CTE = f"""{CLEAN_SETUPS_CTE}, csi AS (SELECT *, {to_int('setuptypecapacity')} AS cap FROM cs), sa AS (
  SELECT r.run_id, csi.propertycode, csi.functionRoomId, count(*) AS n_setups,
    '[' || string_agg({_SETUP_JSON}, ',' ORDER BY functionroomsetuptypename NULLS FIRST,
        functionroomdescription NULLS FIRST, cap NULLS FIRST) || ']' AS setups
  FROM csi JOIN run_settings r ON csi.feed_file = r.setup_path
  WHERE csi.functionRoomId IS NOT NULL GROUP BY ALL)"""

COLLECT_PARTS = f"WITH {PART_ARRAYS_CTE} SELECT run_id, propertycode, functionRoomId, n_parts, parts FROM pa"
COLLECT_SETUPS = f"WITH {SETUP_ARRAYS_CTE} SELECT run_id, propertycode, functionRoomId, n_setups, setups FROM sa"

RUN_HEADERS_CTE = f"{TYPED_CTE}, rh AS (SELECT r.run_id, th.* FROM th JOIN run_settings r ON th.feed_file = r.header_path)"

ATTACH_PARTS = f"""WITH {RUN_HEADERS_CTE}, {PART_ARRAYS_CTE}
SELECT rh.run_id, rh.propertycode, rh.functionRoomId, coalesce(pa.n_parts, 0) AS n_parts, pa.parts
FROM rh LEFT JOIN pa ON rh.run_id = pa.run_id AND rh.propertycode = pa.propertycode
  AND rh.functionRoomId = pa.functionRoomId"""

ATTACH_SETUPS = f"""WITH {RUN_HEADERS_CTE}, {SETUP_ARRAYS_CTE}
SELECT rh.run_id, rh.propertycode, rh.functionRoomId, coalesce(sa.n_setups, 0) AS n_setups, sa.setups
FROM rh LEFT JOIN sa ON rh.run_id = sa.run_id AND rh.propertycode = sa.propertycode
  AND rh.functionRoomId = sa.functionRoomId"""

RUN_PARAMETERS_CTE = """rp0 AS (
  SELECT run_id, unnest(string_split(property_code, ',')) AS code,
    generate_subscripts(string_split(property_code, ','), 1) AS pos,
    string_split(uuid, ',') AS uuids, string_split(sync_type, ',') AS syncs
  FROM run_settings),
rp AS (
  SELECT run_id, code AS property_code,
    arg_max(uuids[pos], pos) FILTER (WHERE uuids[pos] IS NOT NULL) AS uuid,
    arg_max(syncs[pos], pos) FILTER (WHERE syncs[pos] IS NOT NULL) AS sync_type
  FROM rp0 GROUP BY run_id, code)"""

RUN_PARAMETERS = f"WITH {RUN_PARAMETERS_CTE} SELECT run_id, property_code, uuid, sync_type FROM rp"

LOOKUP_WITH_DEFAULT = f"""WITH {RUN_HEADERS_CTE}, {RUN_PARAMETERS_CTE}
SELECT rh.run_id, rh.propertycode, rh.functionRoomId, coalesce(rp.sync_type, 'Unknown') AS sync_type,
  coalesce(rp.uuid, 'Unknown') AS uuid
FROM rh LEFT JOIN rp ON rh.run_id = rp.run_id AND rh.propertycode = rp.property_code"""

STAMP_CONSTANTS = (f"WITH {TYPED_CTE} SELECT feed_file, functionRoomId, 'PENDING' AS status, 'F' AS json_type, "
                   "'aws glue fr job' AS create_id, 'aws glue fr job' AS update_id FROM th")

ORPHAN_CHILDREN = f"""WITH {RUN_HEADERS_CTE}, {CLEAN_PARTS_CTE}, {CLEAN_SETUPS_CTE},
kids AS (
  SELECT r.run_id, 'parts' AS feed, cp.propertycode, cp.functionRoomId
  FROM cp JOIN run_settings r ON cp.feed_file = r.parts_path
  UNION ALL
  SELECT r.run_id, 'setup', cs.propertycode, cs.functionRoomId
  FROM cs JOIN run_settings r ON cs.feed_file = r.setup_path)
SELECT k.run_id, k.feed, k.propertycode, k.functionRoomId, count(*) AS lines
FROM kids k
WHERE NOT EXISTS (SELECT 1 FROM rh WHERE rh.run_id = k.run_id AND rh.propertycode = k.propertycode
                  AND rh.functionRoomId = k.functionRoomId)
GROUP BY ALL"""

PART_REFERENCE_CHECK = f"""WITH {RUN_HEADERS_CTE}, {CLEAN_PARTS_CTE}
SELECT DISTINCT r.run_id, cp.propertycode, cp.functionRoomId, cp.basefunctionroomid
FROM cp JOIN run_settings r ON cp.feed_file = r.parts_path
WHERE cp.propertycode IS NOT NULL AND cp.functionRoomId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM rh WHERE rh.run_id = r.run_id AND rh.propertycode = cp.propertycode
                  AND rh.functionRoomId = cp.basefunctionroomid)"""

INVALID_VALIDITY = f"""WITH {TYPED_CTE}, v AS (
  SELECT *, {lead_date(_S)} AS sd, {lead_date(_E)} AS ed FROM th)
SELECT feed_file, propertycode, functionRoomId, startdatetime, enddatetime,
  CASE WHEN sd IS NULL THEN 'unreadable_start' WHEN ed IS NULL THEN 'unreadable_end'
       WHEN ed < sd THEN 'end_before_start' END AS problem
FROM v WHERE sd IS NULL OR ed IS NULL OR ed < sd"""

_STATE = ("feed_file, abbreviation, description, functionRoomName, areaInSquareFeet, lengthInFeet, widthInFeet, "
          "arealnSquareMeters, lengthInMeters, widthInMeters, minimumOccupancy, maximumOccupancy, "
          "optimalOccupancy, status, statusCode, combinationFunctionRoom, shareable, startdatetime, enddatetime")
_STATE_DESC = ", ".join(f"{c.strip()} DESC NULLS LAST" for c in _STATE.split(","))

CURRENT_CTE = f"""{TYPED_CTE}, cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY propertycode, functionRoomId
                                 ORDER BY extracted_at DESC, loaded_at DESC, {_STATE_DESC}) AS rn
    FROM th WHERE propertycode IS NOT NULL AND functionRoomId IS NOT NULL) WHERE rn = 1)"""

ROOM_CURRENT = f"""WITH {CURRENT_CTE}
SELECT propertycode, functionRoomId, functionRoomName, areaInSquareFeet, maximumOccupancy, status, statusCode,
  startdatetime, enddatetime, extracted_at FROM cur"""

ROOM_LIFESPANS = f"""WITH {TYPED_CTE}, {RUN_PARAMETERS_CTE},
named AS (SELECT DISTINCT propertycode, functionRoomId, extracted_at AS moment FROM th
  WHERE propertycode IS NOT NULL AND functionRoomId IS NOT NULL),
complete AS (SELECT DISTINCT th.propertycode, th.extracted_at AS moment
  FROM th JOIN run_settings s ON s.header_path = th.feed_file
  JOIN rp ON rp.run_id = s.run_id AND rp.property_code = th.propertycode AND rp.sync_type = 'FULL'
  WHERE th.functionRoomId IS NOT NULL),
missed AS (SELECT r.propertycode, r.functionRoomId, c.moment
  FROM (SELECT DISTINCT propertycode, functionRoomId FROM named) r JOIN complete c USING (propertycode)
  ANTI JOIN named n ON n.propertycode = r.propertycode AND n.functionRoomId = r.functionRoomId AND n.moment = c.moment),
listed AS (SELECT n.*, (SELECT min(m.moment) FROM missed m WHERE m.propertycode = n.propertycode
    AND m.functionRoomId = n.functionRoomId AND m.moment > n.moment) AS withdrawn_at FROM named n)
SELECT propertycode, functionRoomId, min(moment) AS listed_from, max(moment) AS last_seen, withdrawn_at
FROM listed GROUP BY propertycode, functionRoomId, withdrawn_at"""


def _readings(table: str) -> str:
    """One row per row of ``table`` and measure, in feet or square feet."""
    measures = (("area", "areaInSquareFeet", "arealnSquareMeters", 0.3048 * 0.3048),
                ("length", "lengthInFeet", "lengthInMeters", 0.3048), ("width", "widthInFeet", "widthInMeters", 0.3048))
    usable = "CASE WHEN isfinite({0}) AND {0} > 0 THEN CAST({0} AS DOUBLE) END"
    parts = " UNION ALL ".join(
        f"SELECT propertycode, functionRoomId, extracted_at, '{name}' AS measure, {usable.format(imperial)} AS imperial, "
        f"{usable.format(metric)} / CAST('{unit!r}' AS DOUBLE) AS metric FROM {table}"
        for name, imperial, metric, unit in measures)
    return (f"SELECT propertycode, functionRoomId, extracted_at, measure, coalesce(imperial, metric) AS value, CASE "
            f"WHEN imperial IS NOT NULL THEN 'imperial' WHEN metric IS NOT NULL THEN 'metric' END AS unit FROM ({parts})")


REPAIRED_ROOM_MEASURES = f"""WITH {CURRENT_CTE}, now AS ({_readings("cur")}), past AS (
  SELECT *, row_number() OVER (PARTITION BY propertycode, functionRoomId, measure
    ORDER BY extracted_at DESC, unit, value DESC) AS place
  FROM ({_readings("th")}) WHERE value IS NOT NULL)
SELECT now.propertycode, now.functionRoomId, now.measure, coalesce(now.value, past.value) AS value,
  coalesce(now.unit, past.unit) AS unit,
  CASE WHEN now.value IS NOT NULL THEN now.extracted_at ELSE past.extracted_at END AS read_at
FROM now LEFT JOIN past ON past.propertycode = now.propertycode AND past.functionRoomId = now.functionRoomId
  AND past.measure = now.measure AND past.place = 1"""

TOP_ROOMS_BY_AREA = f"""WITH {CURRENT_CTE}, ranked AS (
  SELECT propertycode, functionRoomId, areaInSquareFeet,
    row_number() OVER (PARTITION BY propertycode ORDER BY areaInSquareFeet DESC, functionRoomId) AS rank
  FROM cur WHERE areaInSquareFeet IS NOT NULL)
SELECT propertycode, CAST(rank AS INTEGER) AS rank, functionRoomId, areaInSquareFeet FROM ranked WHERE rank <= 3"""

UNIT_MISMATCH_CHECK = f"""WITH {CURRENT_CTE}, x AS (
  SELECT *, CAST(areaInSquareFeet AS DOUBLE) / 10.7639 AS expected FROM cur
  WHERE areaInSquareFeet > 0 AND arealnSquareMeters > 0)
SELECT propertycode, functionRoomId, areaInSquareFeet, arealnSquareMeters,
  CAST(arealnSquareMeters AS DOUBLE) / expected AS ratio
FROM x WHERE abs(CAST(arealnSquareMeters AS DOUBLE) - expected) > 0.05 * expected"""

CURRENT_SETUPS_CTE = f"""{CURRENT_CTE}, {CLEAN_SETUPS_CTE}, lines AS (
  SELECT DISTINCT r.run_id, cs.propertycode, cs.functionRoomId, cs.functionroomsetuptypename,
    cs.functionroomdescription, {to_int('cs.setuptypecapacity')} AS cap
  FROM cs JOIN run_settings r ON cs.feed_file = r.setup_path),
cl AS (
  SELECT cur.propertycode, cur.functionRoomId, cur.statusCode, lower(trim(lines.functionroomsetuptypename, ' ')) AS setup,
    lines.cap
  FROM cur JOIN run_settings r ON cur.feed_file = r.header_path
  JOIN lines ON lines.run_id = r.run_id AND lines.propertycode = cur.propertycode
    AND lines.functionRoomId = cur.functionRoomId
  WHERE lines.functionroomsetuptypename IS NOT NULL)"""

SETUP_CAPACITY_SUMMARY = f"""WITH {CURRENT_SETUPS_CTE}
SELECT propertycode, setup, count(DISTINCT functionRoomId) AS rooms, max(cap) AS max_capacity,
  CAST(sum(cap) AS BIGINT) AS sum_capacity
FROM cl GROUP BY propertycode, setup"""

ROOM_SEARCH_BY_CAPACITY = f"""WITH {CURRENT_SETUPS_CTE}
SELECT propertycode, functionRoomId, max(cap) AS capacity FROM cl
WHERE statusCode = 'AV' AND setup = 'theatre'
GROUP BY propertycode, functionRoomId HAVING max(cap) >= 100"""

DUPLICATE_ROOM_KEYS = f"""WITH raw AS (
  SELECT r.run_id, h.*, row_number() OVER () AS rid
  FROM room_headers h JOIN run_settings r ON h.feed_file = r.header_path),
keyed AS (
  SELECT raw.run_id, {clean('raw.propertycode')} AS propertycode,
    {clean('raw.functionroomid', True, True).replace('raw_pc', 'raw.propertycode')} AS functionRoomId,
    md5(concat_ws('|', {', '.join(f"coalesce('v' || raw.{c}, 'n')" for c in HEADER_COLUMNS)})) AS fp
  FROM raw),
dup AS (
  SELECT run_id, propertycode, functionRoomId, count(*) AS lines, count(DISTINCT fp) = 1 AS identical
  FROM keyed WHERE propertycode IS NOT NULL AND functionRoomId IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 2),
props AS (
  SELECT run_id, functionRoomId, count(DISTINCT propertycode) AS properties
  FROM keyed WHERE propertycode IS NOT NULL AND functionRoomId IS NOT NULL GROUP BY ALL)
SELECT dup.run_id, dup.propertycode, dup.functionRoomId, lines, identical, properties
FROM dup JOIN props USING (run_id, functionRoomId)"""

FEED_DEDUP = """WITH h AS (
  SELECT 'header' AS feed, feed_file, c FROM (SELECT *, count(*) AS c FROM room_headers GROUP BY ALL)),
p AS (SELECT 'parts' AS feed, feed_file, c FROM (SELECT *, count(*) AS c FROM room_parts GROUP BY ALL)),
s AS (SELECT 'setup' AS feed, feed_file, c FROM (SELECT *, count(*) AS c FROM room_setups GROUP BY ALL)),
u AS (SELECT * FROM h UNION ALL SELECT * FROM p UNION ALL SELECT * FROM s)
SELECT feed, feed_file, CAST(sum(c) AS BIGINT) AS rows_in, count(*) AS rows_out,
  count(*) FILTER (WHERE c > 1) AS repeated_lines
FROM u GROUP BY feed, feed_file"""

DOCUMENT_EXACT_DUPLICATES = """WITH g AS (
  SELECT content, min(doc_id) AS canonical_id, count(*) AS copies FROM source_docs
  WHERE content IS NOT NULL AND content <> '' GROUP BY content HAVING count(*) >= 2)
SELECT d.doc_id, g.canonical_id, g.copies FROM source_docs d JOIN g ON d.content = g.content"""

LATE_FEED_FILES = f"""WITH {CLEAN_HEADERS_CTE}, f AS (
  SELECT DISTINCT feed_file, propertycode, extracted_at, loaded_at FROM ch WHERE propertycode IS NOT NULL),
late AS (
  SELECT a.feed_file, count(DISTINCT b.feed_file) AS overtaken_by
  FROM f a JOIN f b ON a.propertycode = b.propertycode AND b.feed_file <> a.feed_file
    AND b.extracted_at > a.extracted_at AND b.loaded_at < a.loaded_at
  GROUP BY a.feed_file),
times AS (SELECT DISTINCT feed_file, extracted_at, loaded_at FROM room_headers)
SELECT times.feed_file, times.extracted_at, times.loaded_at,
  CAST(epoch(times.loaded_at) - epoch(times.extracted_at) AS BIGINT) AS lag_seconds, late.overtaken_by
FROM late JOIN times USING (feed_file)"""

def _ts(v: str) -> str:
    return f"TRY_CAST(replace({v}, 'T', ' ') AS TIMESTAMP)"


def outage_days_cte(first, last) -> str:
    """CTEs up to od: (propertycode, functionRoomId, day) of current rooms'
    strict windows inside the horizon; NULL bounds and inverted windows are
    skipped."""
    lo = f"greatest({lead_date('startDateTime')}, DATE '{first}')"
    hi = f"least({lead_date('endDateTime')}, DATE '{last}')"
    return f"""{CURRENT_CTE}, {strict_windows_cte('cur')},
w AS (SELECT propertycode, functionRoomId, {lo} AS lo, {hi} AS hi FROM sw
      WHERE {_ts('startDateTime')} <= {_ts('endDateTime')}),
od AS (SELECT DISTINCT propertycode, functionRoomId, CAST(d AS DATE) AS day
       FROM w, LATERAL (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d) WHERE lo <= hi)"""


OUTAGE_DAYS = f"WITH {outage_days_cte(*HORIZON)} SELECT propertycode, functionRoomId, day FROM od"

UNAVAILABLE_ROOMS_DAILY = f"""WITH {outage_days_cte(*HORIZON)},
props AS (SELECT propertycode, count(*) AS rooms FROM cur GROUP BY propertycode),
days AS (SELECT CAST(unnest(generate_series(DATE '{HORIZON[0]}', DATE '{HORIZON[1]}', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT p.propertycode, days.day, p.rooms, count(od.functionRoomId) AS unavailable
FROM props p CROSS JOIN days LEFT JOIN od ON od.propertycode = p.propertycode AND od.day = days.day
GROUP BY p.propertycode, days.day, p.rooms"""

DOCUMENT_EXACT_DUPLICATES_BY_PROPERTY = """WITH g AS (
  SELECT propertycode, content, min(doc_id) AS canonical_id, count(*) AS copies FROM source_docs
  WHERE content IS NOT NULL AND content <> '' GROUP BY propertycode, content HAVING count(*) >= 2)
SELECT d.propertycode, d.doc_id, g.canonical_id, g.copies FROM source_docs d
JOIN g ON d.content = g.content AND d.propertycode IS NOT DISTINCT FROM g.propertycode"""

COMBINATION_AREA_CHECK = f"""WITH {CURRENT_CTE}, {CLEAN_PARTS_CTE},
comb AS (
  SELECT r.run_id, cur.propertycode, cur.functionRoomId, cur.areaInSquareFeet
  FROM cur JOIN run_settings r ON cur.feed_file = r.header_path WHERE cur.combinationFunctionRoom),
lines AS (
  SELECT DISTINCT r.run_id, cp.propertycode, cp.functionRoomId, cp.basefunctionroomid AS part
  FROM cp JOIN run_settings r ON cp.feed_file = r.parts_path),
mine AS (
  SELECT c.propertycode, c.functionRoomId, l.part FROM comb c JOIN lines l
    ON c.run_id = l.run_id AND c.propertycode = l.propertycode AND c.functionRoomId = l.functionRoomId
  WHERE l.part IS DISTINCT FROM c.functionRoomId),
sized AS (
  SELECT m.propertycode, m.functionRoomId, a.areaInSquareFeet AS part_area FROM mine m
  LEFT JOIN cur a ON a.propertycode = m.propertycode AND a.functionRoomId = m.part),
summed AS (
  SELECT propertycode, functionRoomId, CAST(count(*) AS INTEGER) AS n_parts,
         count(*) FILTER (WHERE part_area IS NULL) AS missing, sum(CAST(part_area AS DOUBLE)) AS parts_area
  FROM sized GROUP BY propertycode, functionRoomId)
SELECT c.propertycode, c.functionRoomId, c.areaInSquareFeet, s.n_parts, s.parts_area
FROM comb c JOIN summed s ON c.propertycode = s.propertycode AND c.functionRoomId = s.functionRoomId
WHERE s.missing = 0 AND s.n_parts > 0
  AND abs(CAST(c.areaInSquareFeet AS DOUBLE) - s.parts_area) > 0.1 * s.parts_area"""

STATEMENTS = {
    "override_values": OVERRIDE_VALUES,
    "strip_line_breaks": STRIP_LINE_BREAKS,
    "mask_key_chars": MASK_KEY_CHARS,
    "strip_unsafe_chars": STRIP_UNSAFE_CHARS,
    "trim_columns": TRIM_COLUMNS,
    "nullify_placeholders": NULLIFY_PLACEHOLDERS,
    "clean_headers": CLEAN_HEADERS,
    "clean_parts": CLEAN_PARTS,
    "clean_setups": CLEAN_SETUPS,
    "conform_headers": CONFORM_HEADERS,
    "fallback_value": FALLBACK_VALUE,
    "cast_float_default": CAST_FLOAT_DEFAULT,
    "cast_float": CAST_FLOAT,
    "cast_int": CAST_INT,
    "cast_boolean": CAST_BOOLEAN,
    "default_open_start": DEFAULT_OPEN_START,
    "default_open_end": DEFAULT_OPEN_END,
    "drop_validity": DROP_VALIDITY,
    "project_parts": PROJECT_PARTS,
    "project_setups": PROJECT_SETUPS,
    "outage_windows": OUTAGE_WINDOWS,
    "outage_bounded": OUTAGE_BOUNDED,
    "outage_open_ended": OUTAGE_OPEN_ENDED,
    "outage_passthrough": OUTAGE_PASSTHROUGH,
    "outage_windows_strict": OUTAGE_WINDOWS_STRICT,
    "struct_parts": STRUCT_PARTS,
    "struct_setups": STRUCT_SETUPS,
    "collect_parts": COLLECT_PARTS,
    "collect_setups": COLLECT_SETUPS,
    "attach_parts": ATTACH_PARTS,
    "attach_setups": ATTACH_SETUPS,
    "run_parameters": RUN_PARAMETERS,
    "lookup_with_default": LOOKUP_WITH_DEFAULT,
    "stamp_constants": STAMP_CONSTANTS,
    "orphan_children": ORPHAN_CHILDREN,
    "part_reference_check": PART_REFERENCE_CHECK,
    "invalid_validity": INVALID_VALIDITY,
    "room_current": ROOM_CURRENT,
    "room_lifespans": ROOM_LIFESPANS,
    "repaired_room_measures": REPAIRED_ROOM_MEASURES,
    "top_rooms_by_area": TOP_ROOMS_BY_AREA,
    "unit_mismatch_check": UNIT_MISMATCH_CHECK,
    "setup_capacity_summary": SETUP_CAPACITY_SUMMARY,
    "room_search_by_capacity": ROOM_SEARCH_BY_CAPACITY,
    "duplicate_room_keys": DUPLICATE_ROOM_KEYS,
    "feed_dedup": FEED_DEDUP,
    "late_feed_files": LATE_FEED_FILES,
    "combination_area_check": COMBINATION_AREA_CHECK,
    "outage_days": OUTAGE_DAYS,
    "unavailable_rooms_daily": UNAVAILABLE_ROOMS_DAILY,
}
