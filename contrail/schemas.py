"""Fixed schemas and feature lists shared by all stages."""

from pyspark.sql import types as T

STATE_FIELDS = T.StructType([
    T.StructField("icao24", T.StringType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("time_position", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("baro_altitude", T.DoubleType()),
    T.StructField("velocity", T.DoubleType()),
    T.StructField("true_track", T.DoubleType()),
    T.StructField("on_ground", T.BooleanType()),
    T.StructField("category", T.IntegerType()),
])

# One landed poll response: server time plus one element per aircraft in view.
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("time", T.LongType()),
    T.StructField("states", T.ArrayType(STATE_FIELDS)),
])

# Columns of a flattened report, in output order.
REPORT_COLUMNS = [
    "poll_id", "api_time", "pos", "icao24", "callsign", "time_position",
    "latitude", "longitude", "baro_altitude", "velocity", "true_track",
    "on_ground", "category", "event_time",
]

# The state table as the collector writes it (ingest output).
STATE_COLUMNS = [
    "timestamp", "icao24", "callsign", "lat", "lon", "alt", "velocity",
    "true_track", "acceleration", "turn_rate", "vertical_rate", "on_ground",
    "category", "api_time", "seq",
]

STATE_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("icao24", T.StringType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("alt", T.DoubleType()),
    T.StructField("velocity", T.DoubleType()),
    T.StructField("true_track", T.DoubleType()),
    T.StructField("acceleration", T.DoubleType()),
    T.StructField("turn_rate", T.DoubleType()),
    T.StructField("vertical_rate", T.DoubleType()),
    T.StructField("on_ground", T.BooleanType()),
    T.StructField("category", T.IntegerType()),
    T.StructField("api_time", T.LongType()),
    T.StructField("seq", T.LongType()),
])

# The landed state archive, as read back (adds the file each row came from).
POSITIONS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("icao24", T.StringType()),
    T.StructField("callsign", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("alt", T.DoubleType()),
    T.StructField("velocity", T.DoubleType()),
    T.StructField("true_track", T.DoubleType()),
    T.StructField("acceleration", T.DoubleType()),
    T.StructField("turn_rate", T.DoubleType()),
    T.StructField("vertical_rate", T.DoubleType()),
    T.StructField("on_ground", T.BooleanType()),
    T.StructField("category", T.IntegerType()),
    T.StructField("api_time", T.LongType()),
    T.StructField("source_file", T.StringType()),
])
POSITIONS_COLUMNS = POSITIONS_SCHEMA.fieldNames()

# Stored sliding windows: one row per window of consecutive segment reports.
WINDOWS_SCHEMA = T.StructType([
    T.StructField("icao24", T.StringType()),
    T.StructField("segment_id", T.LongType()),
    T.StructField("window_start", T.IntegerType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("window", T.ArrayType(T.ArrayType(T.DoubleType()))),
])

# The 13 per-step features stored in every window, in step order.
WINDOW_FEATURES = [
    "lat", "lon", "alt", "velocity", "true_track", "acceleration", "turn_rate",
    "vertical_rate", "category", "time_diff", "delta_velocity", "delta_alt",
    "delta_heading",
]

# The ten features the sequence model is meant to see, in this order.
MODEL_FEATURES = [
    "alt", "velocity", "true_track", "acceleration", "turn_rate",
    "vertical_rate", "category", "delta_velocity", "delta_alt", "delta_heading",
]

# The ten features the original preparation step actually keeps: it slices
# positions 2-11 of the 13, so time_diff stays and delta_heading is lost.
LEGACY_MODEL_FEATURES = [
    "alt", "velocity", "true_track", "acceleration", "turn_rate",
    "vertical_rate", "category", "time_diff", "delta_velocity", "delta_alt",
]

DATASET_SCHEMA = T.StructType([
    T.StructField("icao24", T.StringType()),
    T.StructField("segment_id", T.LongType()),
    T.StructField("window_start", T.IntegerType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("split", T.StringType()),
    T.StructField("shuffle_key", T.StringType()),
    T.StructField("window", T.ArrayType(T.ArrayType(T.FloatType()))),
])
