"""DuckDB SQL that states what several jobs return, used to test them.

Each constant is one standalone query over views named like the tables
(``report_messages``, ``crime_history``, ``gazetteer``, ``feed_sources``).
The shared prefix decodes the topic the same way the Spark decoder does:
a bare NaN token reads as null, and a record is decodable when its value is
one complete JSON object.
"""

DECODED_REPORTS = r"""
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS arrival_time, value
  FROM report_messages
), txt AS (
  SELECT *, regexp_replace(decode(value), ':\s*NaN\s*([,}])', ': null\1', 'g') AS v
  FROM recs
), js AS (
  SELECT *, CASE WHEN v IS NOT NULL AND v <> '' AND json_valid(v)
                  AND json_type(v) = 'OBJECT' THEN v END AS j
  FROM txt
), typed AS (
  SELECT topic, "partition", "offset", arrival_time, value,
    j IS NOT NULL AS decodable,
    CASE WHEN json_type(j, '$."Report Number"') IN ('UBIGINT', 'BIGINT')
         THEN CAST(json_extract(j, '$."Report Number"') AS BIGINT) END AS report_number,
    CASE WHEN json_type(j, '$.source_id') = 'VARCHAR' THEN json_extract_string(j, '$.source_id') END AS source_id,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN json_extract_string(j, '$.timestamp') END AS ts_text,
    CASE WHEN json_type(j, '$.City') = 'VARCHAR' THEN json_extract_string(j, '$.City') END AS city,
    CASE WHEN json_type(j, '$.latitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN CAST(json_extract(j, '$.latitude') AS DOUBLE) END AS latitude,
    CASE WHEN json_type(j, '$.longitude') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN CAST(json_extract(j, '$.longitude') AS DOUBLE) END AS longitude,
    CASE WHEN json_type(j, '$."Crime Description"') = 'VARCHAR'
         THEN json_extract_string(j, '$."Crime Description"') END AS description,
    CASE WHEN json_type(j, '$."Weapon Used"') = 'VARCHAR'
         THEN json_extract_string(j, '$."Weapon Used"') END AS weapon,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN octet_length(value) = 0 THEN 'empty_value'
         WHEN j IS NULL THEN 'malformed_json'
         WHEN coalesce(json_type(j, '$.latitude') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL'), false)
           OR coalesce(json_type(j, '$.longitude') NOT IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL'), false)
           OR coalesce(json_type(j, '$."Report Number"') NOT IN ('UBIGINT', 'BIGINT', 'NULL'), false)
         THEN 'bad_field_type' END AS reason
  FROM js
), reports AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
         THEN try_strptime(replace(ts_text, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time,
    reason IS NOT NULL AS is_corrupt,
    coalesce(contains(lower(weapon), 'firearm') OR contains(lower(weapon), 'knife')
             OR contains(lower(weapon), 'explosive'), false) AS critical,
    CASE WHEN contains(source_id, 'CCTV') THEN 'cctv' WHEN contains(source_id, 'POLICE') THEN 'police'
         WHEN contains(source_id, 'DRONE') THEN 'drone' WHEN contains(source_id, 'SOS') THEN 'sos'
         ELSE 'other' END AS source_class
  FROM typed
), good AS (
  SELECT * FROM reports WHERE decodable
), timed AS (
  SELECT * FROM reports WHERE event_time IS NOT NULL
), alerts AS (
  SELECT date_trunc('minute', event_time) AS window_start,
         date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
         city, count(*) AS crime_count,
         CASE WHEN count(*) > 3 THEN '🔴 CRITICAL' WHEN count(*) > 0 THEN '🟡 MODERATE'
              ELSE '🟢 LOW' END AS threat_level
  FROM timed GROUP BY ALL
), latest AS (
  SELECT row_number() OVER (ORDER BY arrival_time DESC, topic DESC, "partition" DESC,
                                     "offset" DESC) AS rank, *
  FROM good QUALIFY rank <= 100
)
"""

THREAT_ALERTS = DECODED_REPORTS + "SELECT * FROM alerts"


def _history_time(col: str) -> str:
    """History date text in one of the export's layouts, else NULL."""
    return (f"coalesce("
            f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END, "
            f"CASE WHEN regexp_full_match({col}, '\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({col}, '%d-%m-%Y %H:%M') END, "
            f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d') END)")


HISTORY = f"""
WITH hist AS (SELECT DISTINCT * FROM crime_history),
typed_history AS (
  SELECT report_id, {_history_time('date_reported')} AS reported_at,
         {_history_time('date_of_occurrence')} AS occurred_at,
         city, crime_description AS description,
         CASE WHEN weapon_used IS NULL OR weapon_used IN ('', 'None', 'NaN', 'nan') THEN NULL
              ELSE weapon_used END AS weapon,
         victim_age, victim_gender, crime_domain, police_deployed, case_closed,
         date_reported, date_of_occurrence, crime_description, weapon_used
  FROM hist)
"""

LOAD_CRIME_HISTORY = HISTORY + """
SELECT report_id, reported_at, occurred_at,
       reported_at IS NOT NULL AND occurred_at IS NOT NULL AS date_ok, city, description, weapon,
       victim_age, victim_gender, crime_domain, police_deployed, case_closed
FROM typed_history"""

INGEST_REPORT_MESSAGES = DECODED_REPORTS + """
SELECT topic, "partition", "offset", arrival_time, report_number, source_id, event_time, city,
       latitude, longitude, description, weapon, is_corrupt FROM reports"""

QUARANTINE_BAD_MESSAGES = DECODED_REPORTS + """
SELECT topic, "partition", "offset", arrival_time, value, reason FROM reports WHERE is_corrupt"""

CRITICAL_WEAPON_REPORTS = DECODED_REPORTS + """
SELECT topic, "partition", "offset", arrival_time, event_time, city, source_id, weapon
FROM good WHERE critical"""

SOURCE_CLASSES = DECODED_REPORTS + """
SELECT source_id, any_value(source_class) AS source_class,
       any_value(CASE source_class WHEN 'cctv' THEN 'blue' WHEN 'police' THEN 'darkblue'
                 WHEN 'drone' THEN 'green' WHEN 'sos' THEN 'red' ELSE 'gray' END) AS color,
       any_value(CASE source_class WHEN 'cctv' THEN 'camera' WHEN 'police' THEN 'shield'
                 WHEN 'drone' THEN 'plane' WHEN 'sos' THEN 'exclamation-triangle'
                 ELSE 'info-sign' END) AS icon,
       count(*) AS reports
FROM good GROUP BY source_id"""

INCIDENT_LABELS = DECODED_REPORTS + """
SELECT topic, "partition", "offset",
       'City: ' || coalesce(city, 'nan') || ' | Crime: ' || coalesce(description, 'nan') AS tooltip,
       '[SOURCE: ' || coalesce(source_id, 'nan') || '] ' || coalesce(city, 'nan') || ' | '
         || coalesce(description, 'nan') AS log_line,
       coalesce(strftime(event_time, '%Y-%m-%d %H:%M:%S'), 'nan') AS detail_time
FROM good"""

REPORTS_WITH_CITY_COUNT = DECODED_REPORTS + """
SELECT topic, "partition", "offset", city,
       CASE WHEN city IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY city) END AS city_count
FROM good"""

INCIDENT_KPIS = DECODED_REPORTS + """
SELECT count(*) AS total_incidents, count(*) FILTER (WHERE critical) AS critical_incidents,
       count(DISTINCT source_id) AS unique_sources FROM good"""

CITY_INCIDENT_COUNTS = DECODED_REPORTS + """
SELECT city, count(*) AS reports FROM good WHERE city IS NOT NULL GROUP BY city"""


def _cell(expr: str, zoom: int, px: int, axis: str) -> str:
    world = 256 * 2 ** zoom
    if axis == "x":
        return f"CAST(floor((({expr}) + 180.0) / 360.0 * {world}.0 / {px}.0) AS BIGINT)"
    lat = f"least(greatest({expr}, -85.0511), 85.0511)"
    return (f"CAST(floor((1.0 - asinh(tan(radians({lat}))) / pi()) / 2.0 * {world}.0 / {px}.0)"
            f" AS BIGINT)")


def _heat(source: str, zoom: int = 5, px: int = 15) -> str:
    return f"""
SELECT {_cell('longitude', zoom, px, 'x')} AS cell_x, {_cell('latitude', zoom, px, 'y')} AS cell_y,
       count(*) AS reports
FROM {source} WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL"""


def _clusters(source: str, zoom: int = 5, px: int = 80) -> str:
    return f"""
SELECT {_cell('longitude', zoom, px, 'x')} AS cell_x, {_cell('latitude', zoom, px, 'y')} AS cell_y,
       count(*) AS reports, avg(latitude) AS center_lat, avg(longitude) AS center_lon
FROM {source} WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL"""


HEAT_GRID = DECODED_REPORTS + _heat("good")
MARKER_CLUSTERS = DECODED_REPORTS + _clusters("good")

LATEST_REPORTS = DECODED_REPORTS + """
SELECT CAST(rank AS INTEGER) AS rank, topic, "partition", "offset", arrival_time, event_time,
       source_id, city, latitude, longitude, description, weapon FROM latest"""

DASHBOARD_KPIS = DECODED_REPORTS + """
SELECT count(*) AS total_incidents, count(*) FILTER (WHERE critical) AS critical_incidents,
       count(DISTINCT source_id) AS unique_sources FROM latest HAVING count(*) > 0"""

DASHBOARD_CITY_COUNTS = DECODED_REPORTS + """
SELECT city, count(*) AS reports FROM latest WHERE city IS NOT NULL GROUP BY city"""

DASHBOARD_MARKERS = DECODED_REPORTS + """
SELECT topic, "partition", "offset", CAST(rank AS INTEGER) AS rank, latitude, longitude,
       source_class,
       CASE source_class WHEN 'cctv' THEN 'blue' WHEN 'police' THEN 'darkblue'
            WHEN 'drone' THEN 'green' WHEN 'sos' THEN 'red' ELSE 'gray' END AS color,
       CASE source_class WHEN 'cctv' THEN 'camera' WHEN 'police' THEN 'shield'
            WHEN 'drone' THEN 'plane' WHEN 'sos' THEN 'exclamation-triangle'
            ELSE 'info-sign' END AS icon,
       CASE WHEN city IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY city) END AS city_count,
       critical,
       'City: ' || coalesce(city, 'nan') || ' | Crime: ' || coalesce(description, 'nan') AS tooltip
FROM latest"""

DASHBOARD_HEAT = DECODED_REPORTS + _heat("latest")
DASHBOARD_CLUSTERS = DECODED_REPORTS + _clusters("latest")

LATE_REPORT_SUMMARY = DECODED_REPORTS + """
, d AS (SELECT *, (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS delay FROM timed)
SELECT city, count(*) AS reports, count(*) FILTER (WHERE delay > 60) AS late_reports,
       count(*) FILTER (WHERE delay < 0) AS early_reports, max(delay) AS max_delay_seconds
FROM d GROUP BY city"""

LATE_DROP_CANDIDATES = DECODED_REPORTS + """
, w AS (
  SELECT *, max(event_time) OVER (ORDER BY arrival_time, topic, "partition", "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MINUTE AS watermark
  FROM timed)
SELECT topic, "partition", "offset", city, event_time, date_trunc('minute', event_time) AS window_start,
       watermark
FROM w WHERE date_trunc('minute', event_time) + INTERVAL 1 MINUTE <= watermark"""

SURGE_MINUTES_PER_CITY = DECODED_REPORTS + """
SELECT city, count(*) FILTER (WHERE threat_level = '🔴 CRITICAL') AS critical_minutes,
       count(*) FILTER (WHERE threat_level = '🟡 MODERATE') AS moderate_minutes,
       max(crime_count) AS max_count,
       min(window_start) FILTER (WHERE threat_level = '🔴 CRITICAL') AS first_critical,
       max(window_start) FILTER (WHERE threat_level = '🔴 CRITICAL') AS last_critical
FROM alerts GROUP BY city"""

SURGE_EPISODES = DECODED_REPORTS + """
, c AS (
  SELECT *, epoch(window_start) // 60 - row_number() OVER (PARTITION BY city ORDER BY window_start) AS island
  FROM alerts WHERE threat_level = '🔴 CRITICAL')
SELECT city, min(window_start) AS episode_start, max(window_end) AS episode_end,
       count(*) AS minutes, sum(crime_count) AS reports, max(crime_count) AS peak_count
FROM c GROUP BY city, island"""

HOURLY_CITY_COUNTS = DECODED_REPORTS + """
SELECT date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end, city,
       count(*) AS crime_count, count(*) FILTER (WHERE critical) AS critical_weapon_reports
FROM timed GROUP BY ALL"""

DAILY_CITY_THREAT_SUMMARY = DECODED_REPORTS + """
, daily AS (
  SELECT CAST(event_time AS DATE) AS day, city, count(*) AS reports,
         count(*) FILTER (WHERE critical) AS critical_weapon_reports,
         count(DISTINCT source_id) AS unique_sources
  FROM timed GROUP BY ALL),
mins AS (
  SELECT CAST(window_start AS DATE) AS day, city, count(*) AS critical_minutes
  FROM alerts WHERE threat_level = '🔴 CRITICAL' GROUP BY ALL)
SELECT d.day, d.city, reports, critical_weapon_reports, coalesce(critical_minutes, 0) AS critical_minutes,
       unique_sources
FROM daily d LEFT JOIN mins m ON d.day = m.day AND d.city IS NOT DISTINCT FROM m.city"""

THREAT_LEVEL_DISTRIBUTION = DECODED_REPORTS + """
SELECT date_trunc('hour', window_start) AS hour_start, threat_level, count(*) AS windows,
       sum(crime_count) AS reports
FROM alerts GROUP BY ALL"""

CONCURRENT_CITY_SURGES = DECODED_REPORTS + """
SELECT window_start, count(*) AS critical_cities, list_sort(list(city)) AS cities,
       sum(crime_count) AS total_reports
FROM alerts WHERE threat_level = '🔴 CRITICAL' AND city IS NOT NULL
GROUP BY window_start HAVING count(*) >= 2"""

BUSIEST_CITY_MINUTES = DECODED_REPORTS + """
SELECT CAST(row_number() OVER (ORDER BY crime_count DESC, window_start ASC, city ASC NULLS LAST)
            AS INTEGER) AS rank, window_start, city, crime_count, threat_level
FROM alerts QUALIFY rank <= 20"""

THREAT_ALERT_DETAILS = DECODED_REPORTS + """
SELECT date_trunc('minute', event_time) AS window_start, city, count(*) AS crime_count,
       CASE WHEN count(*) > 3 THEN '🔴 CRITICAL' WHEN count(*) > 0 THEN '🟡 MODERATE'
            ELSE '🟢 LOW' END AS threat_level,
       count(*) FILTER (WHERE critical) AS critical_weapon_reports,
       count(DISTINCT source_id) AS unique_sources,
       count(*) FILTER (WHERE source_class = 'cctv') AS cctv_reports,
       count(*) FILTER (WHERE source_class = 'police') AS police_reports,
       count(*) FILTER (WHERE source_class = 'drone') AS drone_reports,
       count(*) FILTER (WHERE source_class = 'sos') AS sos_reports,
       count(*) FILTER (WHERE source_class = 'other') AS other_reports
FROM timed GROUP BY ALL"""

ALERT_MAP_POINTS = DECODED_REPORTS + """
SELECT a.window_start, a.city, a.crime_count, coalesce(g.lat, 20.5937) AS lat,
       coalesce(g.lon, 78.9629) AS lon, g.city IS NOT NULL AS geocoded
FROM alerts a LEFT JOIN gazetteer g ON a.city = g.city
WHERE a.threat_level = '🔴 CRITICAL'"""

CRITICAL_WEAPONS_BY_CITY = DECODED_REPORTS + """
SELECT city, count(*) AS reports,
       count(*) FILTER (WHERE contains(lower(weapon), 'firearm')) AS firearm_reports,
       count(*) FILTER (WHERE contains(lower(weapon), 'knife')) AS knife_reports,
       count(*) FILTER (WHERE contains(lower(weapon), 'explosive')) AS explosive_reports,
       count(*) FILTER (WHERE critical) AS critical_reports,
       count(*) FILTER (WHERE critical) / count(*) AS critical_share
FROM good WHERE city IS NOT NULL GROUP BY city"""

SOURCE_ACTIVITY = DECODED_REPORTS + """
, seen AS (
  SELECT source_id, count(*) AS reports, count(DISTINCT city) AS cities,
         min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
  FROM good GROUP BY source_id)
SELECT coalesce(s.source_id, f.source_id) AS source_id, f.source_id IS NOT NULL AS registered,
       coalesce(reports, 0) AS reports, coalesce(cities, 0) AS cities, first_arrival, last_arrival
FROM seen s FULL OUTER JOIN feed_sources f ON s.source_id = f.source_id"""

SOURCE_CLASS_COUNTS = DECODED_REPORTS + """
SELECT source_class, count(*) AS reports, count(DISTINCT source_id) AS unique_sources
FROM good GROUP BY source_class"""

CITY_CRIME_TYPE_COUNTS = DECODED_REPORTS + """
SELECT city, description, count(*) AS reports FROM good GROUP BY ALL"""

_BOTH_CITIES = """
, t AS (SELECT city, count(*) AS topic_reports FROM good GROUP BY city),
h AS (SELECT city, count(*) AS history_reports FROM (SELECT DISTINCT report_id, city FROM crime_history) GROUP BY city),
both_cities AS (
  SELECT coalesce(t.city, h.city) AS city, coalesce(topic_reports, 0) AS topic_reports,
         coalesce(history_reports, 0) AS history_reports
  FROM t FULL OUTER JOIN h ON t.city IS NOT DISTINCT FROM h.city)"""

UNGEOCODED_CITIES = DECODED_REPORTS + _BOTH_CITIES + """
SELECT * FROM both_cities b WHERE NOT EXISTS (SELECT 1 FROM gazetteer g WHERE g.city = b.city)"""

CITY_NAME_VARIANTS = DECODED_REPORTS + _BOTH_CITIES + """
, canon AS (SELECT *, lower(trim(nfc_normalize(city))) AS canonical FROM both_cities WHERE city IS NOT NULL)
SELECT city AS spelling, canonical, topic_reports, history_reports FROM canon
QUALIFY count(*) OVER (PARTITION BY canonical) >= 2"""

SHARED_GAZETTEER_POINTS = """
SELECT lat, lon, count(*) AS names, list_sort(list(city)) AS cities
FROM gazetteer GROUP BY lat, lon HAVING count(*) >= 2"""

COORDINATE_OUTLIERS = DECODED_REPORTS + """
, placed AS (
  SELECT r.*, coalesce(g.lat, 20.5937) AS center_lat, coalesce(g.lon, 78.9629) AS center_lon
  FROM good r LEFT JOIN gazetteer g ON r.city = g.city)
SELECT topic, "partition", "offset", city, latitude, longitude, center_lat, center_lon,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing' ELSE 'far' END AS reason
FROM placed
WHERE latitude IS NULL OR longitude IS NULL
   OR abs(latitude - center_lat) > 0.05 + 1e-9 OR abs(longitude - center_lon) > 0.05 + 1e-9"""

MESSAGE_QUALITY_REPORT = DECODED_REPORTS + """
, copies AS (
  SELECT topic, "partition", "offset", count(*) AS n FROM report_messages GROUP BY ALL),
r AS (SELECT reports.*, n FROM reports JOIN copies USING (topic, "partition", "offset")),
wide AS (
  SELECT count(*) AS records, count(*) FILTER (WHERE n > 1) AS landed_twice,
    count(*) FILTER (WHERE reason = 'null_value') AS null_value,
    count(*) FILTER (WHERE reason = 'empty_value') AS empty_value,
    count(*) FILTER (WHERE reason = 'malformed_json') AS malformed_json,
    count(*) FILTER (WHERE reason = 'bad_field_type') AS bad_field_type,
    count(*) FILTER (WHERE decodable AND city IS NULL) AS missing_city,
    count(*) FILTER (WHERE decodable AND event_time IS NULL) AS bad_event_time,
    count(*) FILTER (WHERE decodable AND (latitude IS NULL OR longitude IS NULL)) AS missing_coordinates,
    count(*) FILTER (WHERE decodable AND source_id IS NULL) AS missing_source,
    count(*) FILTER (WHERE decodable AND weapon IS NULL) AS missing_weapon,
    count(*) FILTER (WHERE event_time IS NOT NULL
                     AND (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 > 60) AS late_over_1min
  FROM r)
SELECT * FROM (UNPIVOT wide ON COLUMNS(*) INTO NAME defect VALUE records)"""

RESENT_MESSAGE_GROUPS = """
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS ts, value
  FROM report_messages WHERE value IS NOT NULL AND octet_length(value) > 0)
SELECT arg_min(topic, (ts, topic, "partition", "offset")) AS topic,
       arg_min("partition", (ts, topic, "partition", "offset")) AS first_partition,
       arg_min("offset", (ts, topic, "partition", "offset")) AS first_offset,
       count(*) AS copies, count(DISTINCT "partition") AS partitions,
       min(ts) AS first_arrival, max(ts) AS last_arrival
FROM recs GROUP BY value HAVING count(*) >= 2"""

PARTITION_OFFSET_RANGES = """
WITH per AS (
  SELECT topic, "partition", "offset", count(*) AS n, min(timezone('UTC', "timestamp")) AS t0,
         max(timezone('UTC', "timestamp")) AS t1
  FROM report_messages GROUP BY ALL)
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) AS records, max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       sum(n - 1) AS duplicate_rows, min(t0) AS first_time, max(t1) AS last_time
FROM per GROUP BY ALL"""

LATEST_REPORTS_PER_CITY = DECODED_REPORTS + """
SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY arrival_time DESC, topic DESC,
                  "partition" DESC, "offset" DESC) AS INTEGER) AS rank,
       topic, "partition", "offset", arrival_time, event_time, source_id, description, weapon
FROM good WHERE city IS NOT NULL QUALIFY rank <= 5"""

THREAT_ALERTS_BACKFILL_HISTORY = HISTORY + """
SELECT date_trunc('minute', reported_at) AS window_start,
       date_trunc('minute', reported_at) + INTERVAL 1 MINUTE AS window_end, city,
       count(*) AS crime_count,
       CASE WHEN count(*) > 3 THEN '🔴 CRITICAL' WHEN count(*) > 0 THEN '🟡 MODERATE'
            ELSE '🟢 LOW' END AS threat_level
FROM typed_history WHERE reported_at IS NOT NULL GROUP BY ALL"""

HISTORY_QUALITY_REPORT = HISTORY + """
, rows_per_city AS (SELECT city, count(*) AS n FROM crime_history GROUP BY city)
SELECT t.city, any_value(n) AS rows, count(*) AS distinct_reports, any_value(n) - count(*) AS repeated_rows,
       count(*) FILTER (WHERE reported_at IS NULL) AS bad_reported_dates,
       count(*) FILTER (WHERE occurred_at IS NULL) AS bad_occurrence_dates,
       count(*) FILTER (WHERE weapon IS NULL) AS missing_weapons,
       count(*) FILTER (WHERE victim_age IS NULL OR victim_age < 1 OR victim_age > 120) AS bad_ages,
       count(*) FILTER (WHERE reported_at < occurred_at) AS reported_before_occurred
FROM typed_history t JOIN rows_per_city c ON t.city IS NOT DISTINCT FROM c.city
GROUP BY t.city"""

HEAT_GRID_BY_HOUR = DECODED_REPORTS + f"""
SELECT date_trunc('hour', event_time) AS hour_start, {_cell('longitude', 5, 15, 'x')} AS cell_x,
       {_cell('latitude', 5, 15, 'y')} AS cell_y, count(*) AS reports
FROM good WHERE event_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY ALL"""

MARKER_CLUSTERS_ZOOM_PYRAMID = DECODED_REPORTS + """
, z AS (SELECT g.*, CAST(zoom AS INTEGER) AS zoom FROM good g, range(0, 19) t(zoom)
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT zoom,
  CAST(floor((longitude + 180.0) / 360.0 * (256.0 * pow(2, zoom)) / 80.0) AS BIGINT) AS cell_x,
  CAST(floor((1.0 - asinh(tan(radians(least(greatest(latitude, -85.0511), 85.0511)))) / pi()) / 2.0
             * (256.0 * pow(2, zoom)) / 80.0) AS BIGINT) AS cell_y,
  count(*) AS reports, avg(latitude) AS center_lat, avg(longitude) AS center_lon
FROM z GROUP BY ALL"""

ROLLING_LAST100_KPIS = DECODED_REPORTS + """
, s AS (SELECT *, row_number() OVER (ORDER BY arrival_time, topic, "partition", "offset") AS seq FROM good)
SELECT topic, "partition", "offset", seq,
       count(*) OVER w AS total_incidents,
       count(*) FILTER (WHERE critical) OVER w AS critical_incidents,
       length(list_distinct(list(source_id) OVER w)) AS unique_sources
FROM s WINDOW w AS (ORDER BY seq ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)"""

ROLLING_AVERAGE_CITY_COUNTS = DECODED_REPORTS + """
, x AS (SELECT date_trunc('minute', event_time) - INTERVAL (k) MINUTE AS window_start, city
        FROM timed, range(0, 5) t(k))
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, city, count(*) AS reports,
       count(*) / 5.0 AS avg_per_minute
FROM x GROUP BY ALL"""

HOURLY_KPIS = DECODED_REPORTS + """
SELECT date_trunc('hour', arrival_time) AS hour_start, count(*) AS total_incidents,
       count(*) FILTER (WHERE critical) AS critical_incidents,
       count(DISTINCT source_id) AS unique_sources
FROM good GROUP BY ALL"""

FEED_HISTORY_MISMATCHES = DECODED_REPORTS + """
, h AS (SELECT DISTINCT report_id, city AS hcity, crime_description AS hdesc, weapon_used AS hweapon
        FROM crime_history),
j AS (
  SELECT g.*, h.report_id AS hid, hcity, hdesc, hweapon
  FROM good g LEFT JOIN h ON g.report_number = h.report_id)
SELECT topic, "partition", "offset", report_number,
       CASE WHEN report_number IS NULL THEN 'no_number' WHEN hid IS NULL THEN 'unknown_report'
            ELSE 'field_mismatch' END AS problem
FROM j
WHERE report_number IS NULL OR hid IS NULL OR city IS DISTINCT FROM hcity
   OR description IS DISTINCT FROM hdesc OR weapon IS DISTINCT FROM hweapon"""

HISTORY_CITY_COUNTS = """
SELECT city, count(DISTINCT report_id) AS reports FROM crime_history
WHERE city IS NOT NULL GROUP BY city"""

REPLAY_COVERAGE = DECODED_REPORTS + """
, per AS (SELECT report_number, count(*) AS replays, count(DISTINCT source_id) AS distinct_sources,
                 min(arrival_time) AS first_arrival
          FROM good WHERE report_number IS NOT NULL GROUP BY report_number)
SELECT h.report_id, coalesce(replays, 0) AS replays, coalesce(distinct_sources, 0) AS distinct_sources,
       first_arrival
FROM (SELECT DISTINCT report_id FROM crime_history) h LEFT JOIN per ON h.report_id = per.report_number"""

GEOCODE_HISTORY = """
SELECT h.report_id, h.city, coalesce(g.lat, 20.5937) AS lat, coalesce(g.lon, 78.9629) AS lon,
       g.city IS NOT NULL AS geocoded
FROM (SELECT DISTINCT report_id, city FROM crime_history) h LEFT JOIN gazetteer g ON h.city = g.city"""


def _uniform(salt: str, key: str, seed: int = 42) -> str:
    return (f"(CAST('0x' || substr(md5('{seed}:{salt}:' || CAST({key} AS VARCHAR)), 1, 13) AS BIGINT)"
            f" / 4503599627370496.0)")


_LABELS = ("['CCTV_CAM_01', 'CCTV_CAM_04', 'POLICE_RADIO_DISPATCH', 'CITIZEN_SOS_APP', "
           "'DRONE_SURVEILLANCE', 'HELPLINE_CALL_100']")

ENRICH_HISTORY_REPORTS = f"""
WITH h AS (SELECT DISTINCT report_id, city, date_reported FROM crime_history),
p AS (SELECT h.*, coalesce(g.lat, 20.5937) AS center_lat, coalesce(g.lon, 78.9629) AS center_lon,
             g.city IS NOT NULL AS geocoded
      FROM h LEFT JOIN gazetteer g ON h.city = g.city)
SELECT report_id, city, date_reported AS original_date, '2025-06-01 00:00:00' AS ingest_time,
       {_LABELS}[CAST(floor({_uniform('source', 'report_id')} * 6) AS INTEGER) + 1] AS source_id,
       center_lat, center_lon, geocoded,
       center_lat + (2.0 * {_uniform('lat', 'report_id')} - 1.0) * 0.05 AS latitude,
       center_lon + (2.0 * {_uniform('lon', 'report_id')} - 1.0) * 0.05 AS longitude
FROM p"""

BOOTSTRAP_HISTORY_SAMPLE = f"""
WITH h AS (SELECT DISTINCT * FROM crime_history),
n AS (SELECT row_number() OVER (ORDER BY report_id) - 1 AS ix, * FROM h),
total AS (SELECT count(*) AS n_rows FROM h),
d AS (SELECT range AS draw_id FROM range((SELECT n_rows FROM total)))
SELECT draw_id, report_id, date_reported, city, crime_description, weapon_used
FROM d JOIN n ON n.ix = CAST(floor({_uniform('pick', 'draw_id')} * (SELECT n_rows FROM total)) AS BIGINT)"""

DASHBOARD_KPIS_AS_OF = DECODED_REPORTS + """
, bounds AS (SELECT min(arrival_time) AS lo, max(arrival_time) AS hi FROM good),
grid AS (
  SELECT unnest(generate_series(
           to_timestamp(ceil(epoch(lo) / 3600) * 3600)::TIMESTAMP,
           to_timestamp(ceil(epoch(hi) / 3600) * 3600)::TIMESTAMP, INTERVAL 1 HOUR)) AS as_of
  FROM bounds WHERE lo IS NOT NULL),
ranked AS (
  SELECT as_of, g.*, row_number() OVER (PARTITION BY as_of ORDER BY arrival_time DESC, topic DESC,
                                                 "partition" DESC, "offset" DESC) AS r
  FROM grid JOIN good g ON g.arrival_time <= grid.as_of)
SELECT as_of, count(*) AS total_incidents, count(*) FILTER (WHERE critical) AS critical_incidents,
       count(DISTINCT source_id) AS unique_sources
FROM ranked WHERE r <= 100 GROUP BY as_of"""

LONGEST_SOURCE_SILENCES = DECODED_REPORTS + """
, period AS (SELECT min(arrival_time) AS lo, max(arrival_time) AS hi FROM good),
points AS (
  SELECT source_id, arrival_time AS t FROM good
  UNION ALL SELECT source_id, lo FROM feed_sources, period
  UNION ALL SELECT source_id, hi FROM feed_sources, period),
gaps AS (
  SELECT source_id, lag(t) OVER (PARTITION BY source_id ORDER BY t) AS a, t AS b FROM points WHERE t IS NOT NULL),
longest AS (
  SELECT * FROM gaps WHERE a IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY b - a DESC, a) = 1)
SELECT f.source_id, display_name, home_city, a, b, (epoch_us(b) - epoch_us(a)) / 1e6
FROM feed_sources f LEFT JOIN longest USING (source_id)"""

SURGE_ALERT_LOG = DECODED_REPORTS + """
, ranked AS (
  SELECT *, date_trunc('minute', event_time) AS window_start,
         row_number() OVER (PARTITION BY date_trunc('minute', event_time), city
                            ORDER BY arrival_time, topic, "partition", "offset") AS position,
         count(*) OVER (PARTITION BY date_trunc('minute', event_time), city) AS crime_count
  FROM timed)
SELECT window_start, city, crime_count, arrival_time, (epoch_us(arrival_time) - epoch_us(window_start)) / 1e6,
       topic, "partition", "offset", source_id
FROM ranked WHERE position = 4"""

PLACE_SURGES = DECODED_REPORTS + """
, names AS (
  SELECT *, lower(trim(nfc_normalize(city))) AS canonical, min(city) OVER (PARTITION BY lat, lon) AS place
  FROM gazetteer),
places AS (SELECT * FROM names QUALIFY row_number() OVER (PARTITION BY canonical ORDER BY city) = 1),
per_spelling AS (
  SELECT window_start, coalesce(p.place, lower(trim(nfc_normalize(a.city)))) AS place, a.crime_count
  FROM alerts a LEFT JOIN places p ON p.canonical = lower(trim(nfc_normalize(a.city)))
  WHERE a.city IS NOT NULL)
SELECT window_start, place, sum(crime_count), count(*), max(crime_count) <= 3
FROM per_spelling GROUP BY ALL HAVING sum(crime_count) > 3"""

UNUSUAL_CITY_MINUTES = DECODED_REPORTS + """
, minutes AS (
  SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE)) AS minute FROM alerts),
cities AS (SELECT DISTINCT city FROM alerts),
usual AS (
  SELECT c.city, avg(coalesce(crime_count, 0)) AS mean, stddev_pop(coalesce(crime_count, 0)) AS deviation
  FROM cities c CROSS JOIN minutes m
  LEFT JOIN alerts a ON a.window_start = m.minute AND a.city IS NOT DISTINCT FROM c.city
  GROUP BY c.city)
SELECT window_start, a.city, crime_count, mean, deviation, (crime_count - mean) / deviation
FROM alerts a JOIN usual u ON a.city IS NOT DISTINCT FROM u.city
WHERE threat_level = '🔴 CRITICAL' AND crime_count > mean + 3 * deviation"""
