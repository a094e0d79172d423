"""Declared schemas of every table the jobs read or write.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

ACCESS_LOG_COLUMNS = (
    "session_id", "event_id", "entity_id", "entity_type", "timestamp", "source_ip",
    "geo_city", "geo_country", "geo_lat", "geo_lon", "resource_accessed", "auth_method",
    "auth_result", "session_duration", "command_sequence", "device_os", "device_mac",
    "protocol", "device_fingerprint",
)

_S = T.StringType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()

ACCESS_LOG = T.StructType([
    T.StructField("session_id", _S), T.StructField("event_id", _S),
    T.StructField("entity_id", _S), T.StructField("entity_type", _S),
    T.StructField("timestamp", _TS), T.StructField("source_ip", _S),
    T.StructField("geo_city", _S), T.StructField("geo_country", _S),
    T.StructField("geo_lat", _D), T.StructField("geo_lon", _D),
    T.StructField("resource_accessed", _S), T.StructField("auth_method", _S),
    T.StructField("auth_result", _S), T.StructField("session_duration", _D),
    T.StructField("command_sequence", _S), T.StructField("device_os", _S),
    T.StructField("device_mac", _S), T.StructField("protocol", _S),
    T.StructField("device_fingerprint", _S),
])

LABELS = T.StructType([
    T.StructField("session_id", _S), T.StructField("event_id", _S),
    T.StructField("entity_id", _S), T.StructField("label", _S),
])

LOCATION = T.StructType([
    T.StructField("city", _S), T.StructField("country", _S),
    T.StructField("lat", _D), T.StructField("lon", _D),
])
DEVICE = T.StructType([
    T.StructField("os", _S), T.StructField("mac", _S), T.StructField("protocol", _S),
])
ACTIVE_HOURS = T.StructType([
    T.StructField("start_hour", T.IntegerType()), T.StructField("end_hour", T.IntegerType()),
])

PROFILE_FIELDS = [
    T.StructField("entity_type", _S),
    T.StructField("home_locations", T.ArrayType(LOCATION)),
    T.StructField("active_hours", ACTIVE_HOURS),
    T.StructField("resource_pool", T.ArrayType(_S)),
    T.StructField("typical_auth", _S),
    T.StructField("device_fingerprints", T.ArrayType(DEVICE)),
    T.StructField("sessions_per_day", _D),
    T.StructField("avg_session_duration", _D),
    T.StructField("role_sensitivity", _S),
]
PROFILE_COLUMNS = tuple(f.name for f in PROFILE_FIELDS)

ENTITY_PROFILES = T.StructType([T.StructField("entity_id", _S)] + PROFILE_FIELDS)

PROFILE_UPDATES = T.StructType(
    [T.StructField("update_id", T.LongType()), T.StructField("entity_id", _S)]
    + PROFILE_FIELDS
    + [T.StructField("updated_at", _TS)]
)

INJECTION_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("pattern", _S),
    T.StructField("entity_id", _S), T.StructField("anchor_ts", _TS),
])

DETECTOR_ALERTS = T.StructType([
    T.StructField("session_id", _S), T.StructField("entity_id", _S),
    T.StructField("risk_score", _D), T.StructField("predicted_type", _S),
    T.StructField("predicted_type_confidence", _D), T.StructField("reason", _S),
    T.StructField("created_at", _TS),
])

RESOURCE_CATALOG = T.StructType([
    T.StructField("resource", _S), T.StructField("entity_type", _S),
    T.StructField("sensitive", T.BooleanType()), T.StructField("description", _S),
])

# Typed form of an alert's JSON reason.
DEVIATION_FACTOR = T.StructType([
    T.StructField("feature", _S), T.StructField("description", _S),
    T.StructField("deviation_magnitude", _D),
])
SHAP_FACTOR = T.StructType([
    T.StructField("feature", _S), T.StructField("description", _S),
    T.StructField("shap_contribution", _D), T.StructField("direction", _S),
])
REASON = T.StructType([
    T.StructField("summary", _S),
    T.StructField("top_factors", T.ArrayType(DEVIATION_FACTOR)),
    T.StructField("flag_source", _S),
    T.StructField("classification", T.StructType([
        T.StructField("summary", _S),
        T.StructField("top_factors", T.ArrayType(SHAP_FACTOR)),
    ])),
])

TABLE_SCHEMAS = {
    "access_events": ACCESS_LOG,
    "session_labels": LABELS,
    "entity_profiles": ENTITY_PROFILES,
    "profile_updates": PROFILE_UPDATES,
    "injection_requests": INJECTION_REQUESTS,
    "detector_alerts": DETECTOR_ALERTS,
    "resource_catalog": RESOURCE_CATALOG,
}
