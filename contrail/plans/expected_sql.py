"""Independent DuckDB statements of what the jobs in :mod:`contrail.plans.jobs`
return, over the tables registered as views named ``snapshots``,
``positions`` and ``track_windows``.  The tests run each statement and
compare it with the Spark job; they are a second, plain-SQL reading of the
same rules, not a code path of the library.
"""

# Flattened reports: one row per list element, with poll time and event time.
_FLAT = """
flat AS (
  SELECT poll_id, api_time, CAST(pos AS INTEGER) AS pos,
         st.icao24 AS icao24, st.callsign AS callsign, st.time_position AS time_position,
         st.latitude AS latitude, st.longitude AS longitude, st.baro_altitude AS baro_altitude,
         st.velocity AS velocity, st.true_track AS true_track, st.on_ground AS on_ground,
         st.category AS category,
         to_timestamp(CASE WHEN st.time_position IS NULL OR st.time_position = 0
                           THEN api_time ELSE st.time_position END) AS event_time
  FROM (SELECT poll_id, time AS api_time, generate_subscripts(states, 1) - 1 AS pos,
               unnest(states) AS st FROM snapshots)
)"""

_ACCEPTED = _FLAT + """,
accepted AS (
  SELECT * FROM flat
  WHERE icao24 IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND (velocity IS NULL OR velocity BETWEEN 0 AND 400)
    AND (baro_altitude IS NULL OR baro_altitude BETWEEN -500 AND 18000)
),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY icao24, event_time ORDER BY api_time, poll_id, pos) AS rn
    FROM accepted) WHERE rn = 1
),
prev AS (
  SELECT *,
    lag(event_time) OVER w AS p_time, lag(velocity) OVER w AS p_vel,
    lag(baro_altitude) OVER w AS p_alt, lag(true_track) OVER w AS p_trk
  FROM dedup WINDOW w AS (PARTITION BY icao24 ORDER BY api_time, poll_id, pos)
),
kin AS (
  SELECT *, epoch(event_time)::BIGINT - epoch(p_time)::BIGINT AS dt,
    (p_time IS NOT NULL AND epoch(event_time) - epoch(p_time) > 0
       AND api_time - epoch(p_time) <= 3600) AS live
  FROM prev
),
rated AS (
  SELECT *,
    CASE WHEN live THEN coalesce((velocity - p_vel) / dt, 0) ELSE 0 END AS acceleration,
    CASE WHEN live THEN coalesce((baro_altitude - p_alt) / dt, 0) ELSE 0 END AS vertical_rate,
    CASE WHEN live THEN coalesce((((true_track - p_trk + 180) % 360 + 360) % 360) - 180, 0) / dt
         ELSE 0 END AS turn_rate
  FROM kin
)"""

FLATTENED_REPORTS = "WITH " + _FLAT + " SELECT * FROM flat"

REPORTS_WITH_POSITION = "WITH " + _FLAT + """
SELECT * FROM flat WHERE icao24 IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"""

PLAUSIBLE_REPORTS = "WITH " + _ACCEPTED + " SELECT * FROM accepted"

REJECTED_REPORTS = "WITH " + _FLAT + """
SELECT poll_id, api_time, pos, icao24, latitude, longitude, baro_altitude, velocity,
  CASE WHEN icao24 IS NULL OR latitude IS NULL OR longitude IS NULL THEN 'no_position'
       WHEN velocity IS NOT NULL AND NOT (velocity BETWEEN 0 AND 400) THEN 'velocity'
       ELSE 'altitude' END AS reason
FROM flat
WHERE icao24 IS NULL OR latitude IS NULL OR longitude IS NULL
   OR (velocity IS NOT NULL AND NOT (velocity BETWEEN 0 AND 400))
   OR (baro_altitude IS NOT NULL AND NOT (baro_altitude BETWEEN -500 AND 18000))"""

NORMALIZED_CALLSIGNS = "WITH " + _FLAT + r"""
SELECT poll_id, pos, callsign AS callsign_raw,
  CASE WHEN callsign IS NULL OR callsign = '' THEN 'Unknown'
       ELSE regexp_replace(callsign, '^\s+|\s+$', '', 'g') END AS callsign
FROM flat"""

FIRST_ARRIVALS = "WITH " + _ACCEPTED + " SELECT * FROM dedup"

REPORT_KINEMATICS = "WITH " + _ACCEPTED + """
SELECT icao24, event_time, api_time, dt, acceleration, vertical_rate, turn_rate FROM rated"""

LATE_REPORTS = "WITH " + _ACCEPTED + """
SELECT icao24, event_time, api_time, p_time AS prev_time, dt FROM rated
WHERE p_time IS NOT NULL AND dt <= 0"""

STATE_EXPIRY_RESETS = "WITH " + _ACCEPTED + """
SELECT icao24, event_time, api_time, p_time AS prev_time,
       api_time - epoch(p_time)::BIGINT AS silence
FROM rated WHERE p_time IS NOT NULL AND api_time - epoch(p_time) > 3600"""

_INGESTED = _ACCEPTED + r""",
ingested AS (
  SELECT event_time AS timestamp, icao24,
    CASE WHEN callsign IS NULL OR callsign = '' THEN 'Unknown'
         ELSE regexp_replace(callsign, '^\s+|\s+$', '', 'g') END AS callsign,
    latitude AS lat, longitude AS lon, baro_altitude AS alt, velocity, true_track,
    acceleration, turn_rate, vertical_rate, on_ground, category, api_time,
    row_number() OVER (ORDER BY api_time, poll_id, pos) - 1 AS seq
  FROM rated
)"""

INGESTED_STATES = "WITH " + _INGESTED + " SELECT * FROM ingested"

INGEST_PROGRESS = "WITH " + _INGESTED + """
SELECT api_time, rows, sum(rows) OVER (ORDER BY api_time) AS total
FROM (SELECT api_time, count(*) AS rows FROM ingested GROUP BY api_time)"""

UNION_STATE_BATCHES = "WITH " + _INGESTED + """
SELECT seq, timestamp, icao24, callsign, lat, lon, alt, velocity, true_track, acceleration, turn_rate,
       vertical_rate, on_ground, category, api_time, source_file FROM positions
UNION ALL
SELECT seq, timestamp, icao24, callsign, lat, lon, alt, velocity, true_track, acceleration, turn_rate,
       vertical_rate, on_ground, category, api_time, NULL AS source_file FROM ingested"""

HOURLY_FOLDER_COUNTS = """
SELECT strftime(to_timestamp(api_time) AT TIME ZONE 'UTC', '%Y') AS y,
       strftime(to_timestamp(api_time) AT TIME ZONE 'UTC', '%m') AS m,
       strftime(to_timestamp(api_time) AT TIME ZONE 'UTC', '%d') AS d,
       strftime(to_timestamp(api_time) AT TIME ZONE 'UTC', '%H') AS h,
       count(*) AS rows
FROM positions GROUP BY ALL"""

STATES_OF_JANUARY_2026 = "SELECT * FROM positions WHERE starts_with(source_file, 'y=2026/m=01/')"

STRICTLY_FILTERED_STATES = """
SELECT * FROM positions WHERE velocity BETWEEN 0 AND 400 AND alt BETWEEN -500 AND 15000"""

CLIPPED_VERTICAL_RATES = """
SELECT seq, icao24, CASE WHEN vertical_rate < -50 THEN -50.0 WHEN vertical_rate > 50 THEN 50.0
                         ELSE vertical_rate END AS vertical_rate FROM positions"""

TIME_GAPS = """
SELECT seq, icao24, timestamp,
  coalesce(epoch(timestamp) - epoch(lag(timestamp) OVER (PARTITION BY icao24 ORDER BY timestamp, seq)), 0)::DOUBLE
    AS time_diff
FROM positions"""

HEADING_CHANGES = """
SELECT seq, icao24, timestamp,
  coalesce(((((true_track - lag(true_track) OVER w + 180) % 360) + 360) % 360) - 180, 0)::DOUBLE AS heading_change
FROM positions WINDOW w AS (PARTITION BY icao24 ORDER BY timestamp, seq)"""

_SEGMENTS = """
f AS (SELECT * FROM positions WHERE velocity BETWEEN 0 AND 400 AND alt BETWEEN -500 AND 15000),
g AS (SELECT *, lag(timestamp) OVER w AS pts, lag(on_ground) OVER w AS pog
      FROM f WINDOW w AS (PARTITION BY icao24 ORDER BY timestamp, seq)),
h AS (SELECT *, coalesce(epoch(timestamp) - epoch(pts), 0)::DOUBLE AS time_diff,
        (pts IS NULL OR epoch(timestamp) - epoch(pts) > 300 OR coalesce(on_ground <> pog, false)) AS new_segment
      FROM g),
seg AS (SELECT *, sum(CASE WHEN new_segment THEN 1 ELSE 0 END)
          OVER (PARTITION BY icao24 ORDER BY timestamp, seq ROWS UNBOUNDED PRECEDING)::BIGINT AS segment_id FROM h),
kept AS (SELECT *, count(*) OVER (PARTITION BY icao24, segment_id) AS rows,
           row_number() OVER (PARTITION BY icao24, segment_id ORDER BY timestamp, seq) - 1 AS pos
         FROM seg QUALIFY count(*) OVER (PARTITION BY icao24, segment_id) >= 8)"""

SEGMENTED_TRACKS = "WITH " + _SEGMENTS + """
SELECT seq, icao24, timestamp, time_diff, new_segment, segment_id FROM seg"""

SEGMENT_WINDOW_COUNTS = "WITH " + _SEGMENTS + """
SELECT icao24, segment_id, count(*) AS rows, greatest(count(*) - 9, 0) AS windows,
       min(timestamp) AS start_time, max(timestamp) AS end_time
FROM seg GROUP BY icao24, segment_id HAVING count(*) >= 8"""

KEPT_SEGMENT_ROWS = "WITH " + _SEGMENTS + " SELECT seq, icao24, segment_id, rows FROM kept"

_FILLED = _SEGMENTS + """,
filled AS (
  SELECT *,
    coalesce(true_track,
      last_value(true_track IGNORE NULLS) OVER (PARTITION BY icao24, segment_id ORDER BY timestamp, seq
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(true_track IGNORE NULLS) OVER (PARTITION BY icao24, segment_id ORDER BY timestamp, seq
                                                ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS trk,
    coalesce(category,
      last_value(category IGNORE NULLS) OVER (PARTITION BY icao24, segment_id ORDER BY timestamp, seq
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(category IGNORE NULLS) OVER (PARTITION BY icao24, segment_id ORDER BY timestamp, seq
                                              ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS cat
  FROM kept
)"""

FILLED_SEGMENTS = "WITH " + _FILLED + """
SELECT seq, icao24, segment_id, trk AS true_track, cat AS category FROM filled"""

SEGMENT_DELTAS = "WITH " + _FILLED + """
SELECT seq, icao24, segment_id,
  coalesce(velocity - lag(velocity) OVER w, 0)::DOUBLE AS delta_velocity,
  coalesce(alt - lag(alt) OVER w, 0)::DOUBLE AS delta_alt,
  coalesce(((((trk - lag(trk) OVER w + 180) % 360) + 360) % 360) - 180, 0)::DOUBLE AS delta_heading
FROM filled WINDOW w AS (PARTITION BY icao24, segment_id ORDER BY timestamp, seq)"""

WINDOW_MEMBERS = "WITH " + _SEGMENTS + """
SELECT k.icao24, k.segment_id, CAST(w.ws AS INTEGER) AS window_start, CAST(k.pos - w.ws AS INTEGER) AS step, k.seq
FROM kept k, LATERAL (SELECT unnest(range(greatest(k.pos - 9, 0), least(k.pos, k.rows - 10) + 1)) AS ws) w"""

GAP_SESSIONS = """
WITH g AS (SELECT *, lag(timestamp) OVER (PARTITION BY icao24 ORDER BY timestamp, seq) AS pts FROM positions),
s AS (SELECT *, sum(CASE WHEN pts IS NULL OR epoch(timestamp) - epoch(pts) > 60 THEN 1 ELSE 0 END)
        OVER (PARTITION BY icao24 ORDER BY timestamp, seq ROWS UNBOUNDED PRECEDING)::BIGINT AS session_id FROM g)
SELECT icao24, session_id, count(*) AS rows, min(timestamp) AS start_time, max(timestamp) AS end_time
FROM s GROUP BY icao24, session_id"""

_RESAMPLED = _SEGMENTS + """,
firsts AS (SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY icao24, segment_id, timestamp ORDER BY seq) = 1),
b AS (SELECT *, (floor(epoch(timestamp) / 30) * 30)::BIGINT AS bk FROM firsts),
m AS (SELECT icao24, segment_id, bk, avg(lat) AS lat, avg(lon) AS lon, avg(alt) AS alt, avg(velocity) AS velocity,
        avg(true_track) AS true_track, avg(acceleration) AS acceleration, avg(turn_rate) AS turn_rate,
        avg(vertical_rate) AS vertical_rate, avg(category) AS category, avg(time_diff) AS time_diff
      FROM b GROUP BY ALL),
span AS (SELECT icao24, segment_id, min(bk) AS lo, max(bk) AS hi FROM b GROUP BY ALL),
grid AS (SELECT icao24, segment_id, unnest(range(lo, hi + 1, 30)) AS bk FROM span),
res AS (SELECT g.icao24, g.segment_id, g.bk, m.* EXCLUDE (icao24, segment_id, bk)
        FROM grid g LEFT JOIN m USING (icao24, segment_id, bk))"""

RESAMPLED_SEGMENTS = "WITH " + _RESAMPLED + """
SELECT icao24, segment_id, to_timestamp(bk) AS bucket, * EXCLUDE (icao24, segment_id, bk) FROM res"""

STATE_COLUMN_OVERVIEW = """
WITH t AS (SELECT count(*) AS rows, count(DISTINCT source_file) AS files FROM positions),
nn AS (UNPIVOT (SELECT count(seq) AS seq, count(timestamp) AS timestamp, count(icao24) AS icao24,
                  count(callsign) AS callsign, count(lat) AS lat, count(lon) AS lon, count(alt) AS alt,
                  count(velocity) AS velocity, count(true_track) AS true_track, count(acceleration) AS acceleration,
                  count(turn_rate) AS turn_rate, count(vertical_rate) AS vertical_rate, count(on_ground) AS on_ground,
                  count(category) AS category, count(api_time) AS api_time, count(source_file) AS source_file
                FROM positions) ON COLUMNS(*) INTO NAME column_name VALUE non_null),
ty AS (SELECT * FROM (VALUES ('seq','bigint'),('timestamp','timestamp'),('icao24','string'),('callsign','string'),
        ('lat','double'),('lon','double'),('alt','double'),('velocity','double'),('true_track','double'),
        ('acceleration','double'),('turn_rate','double'),('vertical_rate','double'),('on_ground','boolean'),
        ('category','int'),('api_time','bigint'),('source_file','string')) v(column_name, data_type))
SELECT column_name, data_type, non_null, rows, files FROM nn JOIN ty USING (column_name), t"""

NULLS_PER_COLUMN = """
UNPIVOT (SELECT count(*) - count(seq) AS seq, count(*) - count(timestamp) AS timestamp,
           count(*) - count(icao24) AS icao24, count(*) - count(callsign) AS callsign, count(*) - count(lat) AS lat,
           count(*) - count(lon) AS lon, count(*) - count(alt) AS alt, count(*) - count(velocity) AS velocity,
           count(*) - count(true_track) AS true_track, count(*) - count(acceleration) AS acceleration,
           count(*) - count(turn_rate) AS turn_rate, count(*) - count(vertical_rate) AS vertical_rate,
           count(*) - count(on_ground) AS on_ground, count(*) - count(category) AS category,
           count(*) - count(api_time) AS api_time, count(*) - count(source_file) AS source_file
         FROM positions) ON COLUMNS(*) INTO NAME column_name VALUE nulls"""

_LONG = """
lv AS (UNPIVOT (SELECT lat, lon, alt, velocity, true_track, acceleration, turn_rate, vertical_rate,
                       category::DOUBLE AS category FROM positions)
       ON COLUMNS(*) INTO NAME column_name VALUE value)"""

COLUMN_SUMMARIES = "WITH " + _LONG + """,
names AS (SELECT * FROM (VALUES ('lat'),('lon'),('alt'),('velocity'),('true_track'),('acceleration'),
          ('turn_rate'),('vertical_rate'),('category')) v(column_name)),
st AS (SELECT column_name, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
         min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
         quantile_cont(value, 0.75) AS p75, max(value) AS max
       FROM lv GROUP BY column_name)
SELECT n.column_name, coalesce(st.count, 0) AS count, mean, std, min, p25, p50, p75, max
FROM names n LEFT JOIN st USING (column_name)"""

AIRCRAFT_COUNTS = """
SELECT icao24, count(*) AS rows, row_number() OVER (ORDER BY count(*) DESC, icao24) AS rank
FROM positions GROUP BY icao24"""

AIRCRAFT_DENSITY = """
WITH c AS (SELECT icao24, count(*) AS n FROM positions GROUP BY icao24)
SELECT count(*) AS aircraft, sum(n)::BIGINT AS rows, sum(n) / count(*) AS mean_rows, max(n) AS max_rows,
       count(*) FILTER (WHERE n = 1) AS seen_once, count(*) FILTER (WHERE n > 20) AS rich FROM c"""

RICH_AIRCRAFT = "SELECT icao24, count(*) AS rows FROM positions GROUP BY icao24 HAVING count(*) > 20"

EXTREME_RATE_COUNTS = """
SELECT count(*) FILTER (WHERE abs(vertical_rate) > 100) AS vertical_rate_over,
       count(*) FILTER (WHERE abs(acceleration) > 10) AS acceleration_over FROM positions"""

RATE_TAIL_QUANTILES = """
WITH lv AS (UNPIVOT (SELECT acceleration, turn_rate, vertical_rate FROM positions)
            ON COLUMNS(*) INTO NAME column_name VALUE value),
names AS (SELECT * FROM (VALUES ('acceleration'), ('turn_rate'), ('vertical_rate')) n(column_name)),
q AS (SELECT column_name, quantile_cont(value, [0.001, 0.01, 0.99, 0.999]) AS qs FROM lv GROUP BY column_name)
SELECT n.column_name, p.prob::DOUBLE AS prob, q.qs[p.i] AS value
FROM names n CROSS JOIN (VALUES (1, 0.001), (2, 0.01), (3, 0.99), (4, 0.999)) p(i, prob)
LEFT JOIN q USING (column_name)"""

BOX_PLOT_STATS = """
WITH lv AS (UNPIVOT (SELECT velocity, acceleration, turn_rate, vertical_rate FROM positions)
            ON COLUMNS(*) INTO NAME column_name VALUE value),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM lv GROUP BY column_name)
SELECT q.column_name, q1, median, q3, q3 - q1 AS iqr,
  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1)) AS outliers_low,
  count(*) FILTER (WHERE value > q3 + 1.5 * (q3 - q1)) AS outliers_high
FROM q JOIN lv USING (column_name) GROUP BY q.column_name, q1, median, q3"""

GEO_EXTENT = "SELECT min(lon) AS min_lon, max(lon) AS max_lon, min(lat) AS min_lat, max(lat) AS max_lat FROM positions"

GEO_DENSITY = """
SELECT floor(lon / 1.0)::BIGINT AS lon_cell, floor(lat / 1.0)::BIGINT AS lat_cell, count(*) AS rows
FROM positions WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL"""


def _histogram(values_cte: str, bins: int, count_name: str) -> str:
    return f"""
WITH {values_cte},
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM vals),
bins AS (SELECT i::INTEGER AS bin, lo + i * (hi - lo) / {bins} AS lower, lo + (i + 1) * (hi - lo) / {bins} AS upper,
                hi FROM r, range({bins}) t(i) WHERE lo IS NOT NULL)
SELECT bin, lower, upper,
  (SELECT count(*) FROM vals WHERE v >= lower AND (v < upper OR (bin = {bins - 1} AND v <= hi))) AS {count_name}
FROM bins"""


def _density(values_cte: str, bins: int) -> str:
    return f"""
WITH {values_cte},
s AS (SELECT count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM vals),
grid AS (SELECT i::INTEGER AS point, lo + i * (hi - lo) / 199 AS x, sd * pow(n, -0.2) AS h, (hi - lo) / {bins} AS w
         FROM s, range(200) t(i) WHERE n >= 2 AND hi > lo)
SELECT point, x, sum(exp(-0.5 * pow((x - v) / h, 2))) / sqrt(2 * pi()) / h * w AS density
FROM grid, vals GROUP BY point, x, h, w"""


_PER_AIRCRAFT = "vals AS (SELECT count(*)::DOUBLE AS v FROM positions GROUP BY icao24)"
_GAPS = """vals AS (SELECT v FROM (SELECT (epoch(timestamp) - epoch(lag(timestamp) OVER
           (PARTITION BY icao24 ORDER BY timestamp, seq)))::DOUBLE AS v FROM positions) WHERE v IS NOT NULL)"""
_SESSIONS = """vals AS (SELECT rows::DOUBLE AS v FROM (""" + GAP_SESSIONS + "))"

AIRCRAFT_COUNT_HISTOGRAM = _histogram(_PER_AIRCRAFT, 50, "aircraft")
AIRCRAFT_COUNT_DENSITY = _density(_PER_AIRCRAFT, 50)
INTERVAL_HISTOGRAM = _histogram(_GAPS, 100, "gaps")
INTERVAL_DENSITY = _density(_GAPS, 100)
SESSION_LENGTH_HISTOGRAM = _histogram(_SESSIONS, 50, "sessions")


def _one_row_summary(values_cte: str) -> str:
    return f"""
WITH {values_cte}
SELECT count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25,
       quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max FROM vals"""


SEQUENCE_LENGTH_STATS = _one_row_summary(_PER_AIRCRAFT)
SESSION_LENGTH_STATS = _one_row_summary(_SESSIONS)

ORDERED_PREVIEW = """
SELECT row_number() OVER (ORDER BY icao24, timestamp, seq)::INTEGER AS pos, *
FROM positions ORDER BY icao24, timestamp, seq LIMIT 5"""

_TOP = "top AS (SELECT icao24 FROM positions GROUP BY icao24 ORDER BY count(*) DESC, icao24 LIMIT 1)"

TOP_AIRCRAFT_TRACE = f"""
WITH {_TOP}
SELECT row_number() OVER (ORDER BY timestamp, seq)::INTEGER AS pos, icao24, timestamp, velocity, acceleration,
       turn_rate
FROM positions WHERE icao24 IN (SELECT icao24 FROM top) ORDER BY timestamp, seq LIMIT 10"""

TOP_AIRCRAFT_INTERVALS = f"""
WITH {_TOP},
g AS (SELECT seq, timestamp, (epoch(timestamp) - epoch(lag(timestamp) OVER (ORDER BY timestamp, seq)))::DOUBLE
        AS time_diff FROM positions WHERE icao24 IN (SELECT icao24 FROM top))
SELECT seq, timestamp, time_diff, avg(time_diff) OVER () AS mean_time_diff FROM g"""

TOP_ALTITUDE_PROFILES = """
WITH top AS (SELECT icao24, row_number() OVER (ORDER BY count(*) DESC, icao24)::INTEGER AS rank
             FROM positions GROUP BY icao24 ORDER BY count(*) DESC, icao24 LIMIT 5)
SELECT rank, icao24, seq, timestamp, alt FROM positions JOIN top USING (icao24)"""

TRACKS_OF_RICH_AIRCRAFT = """
SELECT * FROM positions WHERE icao24 IN (SELECT icao24 FROM positions GROUP BY icao24 HAVING count(*) > 20)"""

_FEATURES = """
sel AS (SELECT icao24, segment_id, window_start, start_time,
          list_transform("window", lambda s: [s[3], s[4], s[5], s[6], s[7], s[8], s[9], s[11], s[12], s[13]]) AS win
        FROM track_windows)"""

SELECTED_FEATURES = "WITH " + _FEATURES + """
SELECT icao24, segment_id, window_start, start_time, win AS "window" FROM sel"""

_SPLIT = _FEATURES + """,
ranked AS (SELECT *, row_number() OVER (ORDER BY icao24, segment_id, window_start) AS rank,
                  count(*) OVER () AS n FROM sel),
split AS (SELECT *, CASE WHEN rank <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM ranked)"""

WINDOW_SPLIT = "WITH " + _SPLIT + " SELECT icao24, segment_id, window_start, rank, split FROM split"

TIME_SPLIT = """
WITH ranked AS (SELECT *, row_number() OVER (ORDER BY start_time, icao24, segment_id, window_start) AS rank,
                  count(*) OVER () AS n FROM track_windows)
SELECT icao24, segment_id, window_start, start_time, rank,
       CASE WHEN rank <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM ranked"""

_SCALER = _SPLIT + """,
cells AS (SELECT generate_subscripts(step, 1) - 1 AS position, unnest(step) AS x
          FROM (SELECT unnest(win) AS step FROM split WHERE split = 'train')),
names AS (SELECT * FROM (VALUES (0,'alt'),(1,'velocity'),(2,'true_track'),(3,'acceleration'),(4,'turn_rate'),
          (5,'vertical_rate'),(6,'category'),(7,'delta_velocity'),(8,'delta_alt'),(9,'delta_heading')) v(position, feature)),
stats AS (SELECT position, count(x) FILTER (WHERE NOT isnan(x)) AS n, avg(x) FILTER (WHERE NOT isnan(x)) AS mean,
                 stddev_pop(x) FILTER (WHERE NOT isnan(x)) AS sd FROM cells GROUP BY position),
scaler AS (SELECT names.position::INTEGER AS position, feature, coalesce(n, 0) AS n, mean,
                  CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS scale
           FROM names LEFT JOIN stats USING (position))"""

FITTED_SCALER = "WITH " + _SCALER + " SELECT * FROM scaler"

_SCALED = _SCALER + """,
m AS (SELECT list(mean ORDER BY position) AS means, list(scale ORDER BY position) AS scales FROM scaler),
scaled AS (SELECT icao24, segment_id, window_start, start_time, split, rank,
             list_transform(win, lambda s: list_transform(range(10), lambda j: ((s[j + 1] - means[j + 1]) / scales[j + 1])::FLOAT))
               AS win
           FROM split, m),
clipped AS (SELECT * REPLACE (list_transform(win, lambda s: list_transform(s, lambda x:
              CASE WHEN x < -5 THEN -5::FLOAT WHEN x > 5 THEN 5::FLOAT ELSE x END)) AS win) FROM scaled)"""

SCALED_WINDOWS = "WITH " + _SCALED + """
SELECT icao24, segment_id, window_start, split, win AS "window" FROM scaled"""

CLIPPED_WINDOWS = "WITH " + _SCALED + """
SELECT icao24, segment_id, window_start, split, win AS "window" FROM clipped"""

DATASET_QUALITY = "WITH " + _SCALED + """,
s AS (SELECT * FROM (VALUES ('train'), ('test')) v(split)),
q AS (SELECT split, count(*) AS windows,
        sum(len(list_filter(flatten(win), lambda x: x IS NULL OR isnan(x)))) AS null_cells,
        sum(len(list_filter(flatten(win), lambda x: isinf(x)))) AS infinite_cells FROM clipped GROUP BY split)
SELECT split, coalesce(windows, 0) AS windows, coalesce(null_cells, 0)::BIGINT AS null_cells,
       coalesce(infinite_cells, 0)::BIGINT AS infinite_cells FROM s LEFT JOIN q USING (split)"""

DATASET_SHAPE = "WITH " + _SCALED + """,
s AS (SELECT * FROM (VALUES ('train'), ('test'), ('all')) v(split)),
q AS (SELECT split, count(*) AS windows, max(len(win)) AS steps, max(len(win[1])) AS features FROM clipped
      GROUP BY split
      UNION ALL SELECT 'all', count(*), max(len(win)), max(len(win[1])) FROM clipped)
SELECT split, coalesce(windows, 0) AS windows, coalesce(steps, 0)::INTEGER AS steps,
       coalesce(features, 0)::INTEGER AS features FROM s LEFT JOIN q USING (split)"""

STORED_WINDOWS = "SELECT * FROM track_windows"

# Job name -> statement of its expected result.
SEGMENT_SUMMARIES = "WITH " + _SEGMENTS + """,
steps AS (SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
          FROM kept WINDOW w AS (PARTITION BY icao24, segment_id ORDER BY timestamp, seq))
SELECT icao24, segment_id, count(*) AS rows, min(timestamp) AS start_time,
       (epoch(max(timestamp)) - epoch(min(timestamp)))::DOUBLE AS duration,
       sum(CASE WHEN plat IS NULL THEN 0 ELSE 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(lat - plat) / 2), 2)
         + cos(radians(lat)) * cos(radians(plat)) * pow(sin(radians(lon - plon) / 2), 2)))) END) AS distance,
       avg(velocity) AS mean_speed, min(alt) AS min_alt, max(alt) AS max_alt
FROM steps GROUP BY icao24, segment_id"""

ANOMALOUS_SEGMENTS = "WITH " + _SEGMENTS + """,
marked AS (SELECT *, abs(vertical_rate) > 100 OR abs(acceleration) > 10 AS extreme FROM seg)
SELECT icao24, segment_id, count(*) AS rows, count(*) FILTER (extreme) AS extreme_rows,
       min(timestamp) AS start_time, max(timestamp) AS end_time, min(timestamp) FILTER (extreme) AS first_extreme,
       max(abs(vertical_rate)) AS peak_vertical_rate, max(abs(acceleration)) AS peak_acceleration
FROM marked GROUP BY icao24, segment_id HAVING bool_or(extreme)"""

CATEGORY_MIX = """
SELECT category, count(*) AS reports, count(DISTINCT icao24) AS aircraft FROM positions GROUP BY category"""

NUMERIC_FEATURES = """
SELECT seq, lat, lon, alt, velocity, true_track, acceleration, turn_rate, vertical_rate, category FROM positions"""

FEED_HEALTH = """
WITH polls AS (SELECT poll_id, min(time) AS time, count(*) AS copies, max(coalesce(len(states), 0)) AS filled
               FROM snapshots GROUP BY poll_id),
landed AS (SELECT poll_id, min(landed_at) AS landed_at FROM deliveries GROUP BY poll_id),
gaps AS (SELECT time, time - lag(time) OVER (ORDER BY time) AS gap FROM (SELECT DISTINCT time FROM polls))
SELECT make_timestamp((time // 3600) * 3600000000) AS hour, count(*) AS polls,
       count(*) FILTER (filled = 0) AS empty_polls, sum(copies - 1)::BIGINT AS repeats,
       max(gap) AS longest_gap, max(landed_at - time) AS max_delay
FROM polls JOIN gaps USING (time) LEFT JOIN landed USING (poll_id) GROUP BY time // 3600"""

FLIGHT_LOG = """
WITH marked AS (
  SELECT *, epoch(timestamp) AS t, lag(on_ground) OVER w AS before_ground, epoch(lag(timestamp) OVER w) AS before_t,
         lag(lat) OVER w AS before_lat, lag(lon) OVER w AS before_lon,
         lead(on_ground) OVER w AS after_ground, epoch(lead(timestamp) OVER w) AS after_t,
         lead(lat) OVER w AS after_lat, lead(lon) OVER w AS after_lon
  FROM positions WHERE on_ground IS NOT NULL WINDOW w AS (PARTITION BY icao24 ORDER BY timestamp, seq)
),
air AS (
  SELECT *, sum(CASE WHEN before_t IS NULL OR before_ground OR t - before_t > 3600 THEN 1 ELSE 0 END)
              OVER (PARTITION BY icao24 ORDER BY timestamp, seq) AS flight
  FROM marked WHERE NOT on_ground
),
names AS (
  SELECT icao24, flight, callsign, row_number() OVER (PARTITION BY icao24, flight ORDER BY count(*) DESC, callsign) AS place
  FROM air WHERE callsign NOT IN ('', 'Unknown') GROUP BY icao24, flight, callsign
),
flights AS (
  SELECT icao24, flight, min(timestamp) AS start_time, max(timestamp) AS end_time, count(*) AS reports,
         arg_min(struct_pack(ok := before_ground AND t - before_t <= 3600, lat := before_lat, lon := before_lon), struct_pack(t := t, s := seq)) AS a,
         arg_max(struct_pack(ok := after_ground AND after_t - t <= 3600, lat := after_lat, lon := after_lon), struct_pack(t := t, s := seq)) AS z
  FROM air GROUP BY icao24, flight
)
SELECT f.icao24, f.flight::BIGINT AS flight, n.callsign, start_time, end_time, reports,
       CASE WHEN a.ok THEN a.lat END AS takeoff_lat, CASE WHEN a.ok THEN a.lon END AS takeoff_lon,
       CASE WHEN z.ok THEN z.lat END AS landing_lat, CASE WHEN z.ok THEN z.lon END AS landing_lon
FROM flights f LEFT JOIN names n ON n.icao24 = f.icao24 AND n.flight = f.flight AND n.place = 1"""

SEPARATION_LOSSES = "WITH " + _INGESTED + """,
air AS (SELECT * FROM ingested WHERE NOT on_ground AND alt IS NOT NULL),
pairs AS (
  SELECT a.icao24 AS icao24_a, b.icao24 AS icao24_b, a.api_time, round(abs(a.alt - b.alt), 2) AS level,
         2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance
  FROM air a JOIN air b ON a.api_time = b.api_time AND a.icao24 < b.icao24
),
losses AS (SELECT * FROM pairs WHERE distance < 9260 AND level < 304.8),
polls AS (SELECT DISTINCT icao24_a, icao24_b, api_time FROM losses),
starts AS (
  SELECT *, CASE WHEN api_time - lag(api_time) OVER w <= 300 THEN 0 ELSE 1 END AS new
  FROM polls WINDOW w AS (PARTITION BY icao24_a, icao24_b ORDER BY api_time)
),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY icao24_a, icao24_b ORDER BY api_time) AS encounter FROM starts)
SELECT icao24_a, icao24_b, to_timestamp(min(api_time)) AS start_time, to_timestamp(max(api_time)) AS end_time,
       count(DISTINCT api_time) AS polls, min(distance) AS distance,
       arg_min(level, struct_pack(d := distance, l := level)) AS altitude_difference
FROM numbered JOIN losses USING (icao24_a, icao24_b, api_time) GROUP BY icao24_a, icao24_b, encounter"""

BY_JOB = {
    "segment_summary": SEGMENT_SUMMARIES,
    "anomalous_segments": ANOMALOUS_SEGMENTS,
    "category_mix": CATEGORY_MIX,
    "numeric_features": NUMERIC_FEATURES,
    "feed_health": FEED_HEALTH,
    "flatten_snapshots": FLATTENED_REPORTS,
    "require_position": REPORTS_WITH_POSITION,
    "plausible_states": PLAUSIBLE_REPORTS,
    "rejected_reports": REJECTED_REPORTS,
    "normalize_callsigns": NORMALIZED_CALLSIGNS,
    "dedup_reports": FIRST_ARRIVALS,
    "kinematics": REPORT_KINEMATICS,
    "late_reports": LATE_REPORTS,
    "state_expiry_resets": STATE_EXPIRY_RESETS,
    "ingest_snapshots_batch": INGESTED_STATES,
    "ingest_progress": INGEST_PROGRESS,
    "union_state_batches": UNION_STATE_BATCHES,
    "write_hourly_states": HOURLY_FOLDER_COUNTS,
    "read_states_month": STATES_OF_JANUARY_2026,
    "hard_filter": STRICTLY_FILTERED_STATES,
    "clip_vertical_rate": CLIPPED_VERTICAL_RATES,
    "time_gaps": TIME_GAPS,
    "heading_changes": HEADING_CHANGES,
    "segment_tracks": SEGMENTED_TRACKS,
    "segment_window_counts": SEGMENT_WINDOW_COUNTS,
    "filter_segments": KEPT_SEGMENT_ROWS,
    "fill_segments": FILLED_SEGMENTS,
    "delta_features": SEGMENT_DELTAS,
    "sliding_windows": WINDOW_MEMBERS,
    "gap_sessions": GAP_SESSIONS,
    "resample_segments": RESAMPLED_SEGMENTS,
    "save_windows": STORED_WINDOWS,
    "select_features": SELECTED_FEATURES,
    "split_windows": WINDOW_SPLIT,
    "time_split_dataset": TIME_SPLIT,
    "fit_scaler": FITTED_SCALER,
    "apply_scaler": SCALED_WINDOWS,
    "clip_scaled": CLIPPED_WINDOWS,
    "dataset_quality_report": DATASET_QUALITY,
    "dataset_shape": DATASET_SHAPE,
    "table_overview": STATE_COLUMN_OVERVIEW,
    "describe_columns": COLUMN_SUMMARIES,
    "null_counts": NULLS_PER_COLUMN,
    "aircraft_counts": AIRCRAFT_COUNTS,
    "aircraft_density": AIRCRAFT_DENSITY,
    "rich_aircraft": RICH_AIRCRAFT,
    "extreme_counts": EXTREME_RATE_COUNTS,
    "tail_quantiles": RATE_TAIL_QUANTILES,
    "box_stats": BOX_PLOT_STATS,
    "geo_extent": GEO_EXTENT,
    "geo_density": GEO_DENSITY,
    "aircraft_count_histogram": AIRCRAFT_COUNT_HISTOGRAM,
    "aircraft_count_density": AIRCRAFT_COUNT_DENSITY,
    "interval_distribution": INTERVAL_HISTOGRAM,
    "interval_density": INTERVAL_DENSITY,
    "sequence_length_stats": SEQUENCE_LENGTH_STATS,
    "session_length_stats": SESSION_LENGTH_STATS,
    "session_length_histogram": SESSION_LENGTH_HISTOGRAM,
    "ordered_preview": ORDERED_PREVIEW,
    "top_aircraft_trace": TOP_AIRCRAFT_TRACE,
    "top_aircraft_intervals": TOP_AIRCRAFT_INTERVALS,
    "top_altitude_profiles": TOP_ALTITUDE_PROFILES,
    "tracks_of_rich_aircraft": TRACKS_OF_RICH_AIRCRAFT,
    "flight_log": FLIGHT_LOG,
    "separation_losses": SEPARATION_LOSSES,
}
