"""Column expressions used across the jobs.  All are native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailwatch import vocab


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since the epoch of a zone-less timestamp, independent of session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", _epoch(), c)


def micros_to_ts(col: Column) -> Column:
    """Inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", col, _epoch())


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius: float = vocab.EARTH_RADIUS_KM) -> Column:
    """Great-circle distance; NULL when any input is NULL."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return 2.0 * radius * F.asin(F.sqrt(a))


def safe_log1p(col: Column, cap: float | None = None) -> Column:
    """ln(1 + v) with NULL taken as 0, then raised to at least 0 and optionally capped."""
    v = F.coalesce(col.cast("double"), F.lit(0.0))
    if cap is not None:
        v = F.least(v, F.lit(float(cap)))
    return F.log1p(F.greatest(v, F.lit(0.0)))


def fingerprint(os_col: Column, mac_col: Column, protocol_col: Column) -> Column:
    """``os|mac|protocol``, a NULL part written as empty."""
    return F.concat_ws("|", F.coalesce(os_col, F.lit("")), F.coalesce(mac_col, F.lit("")),
                       F.coalesce(protocol_col, F.lit("")))


def profile_fingerprints(devices: Column) -> Column:
    """Pipe-joined fingerprints of a profile's device list, in order; empty for NULL."""
    return F.transform(F.coalesce(devices, F.array().cast("array<struct<os:string,mac:string,protocol:string>>")),
                       lambda d: fingerprint(d["os"], d["mac"], d["protocol"]))


def risk_band(score: Column) -> Column:
    return F.when(score >= 80, F.lit("high")).when(score >= 50, F.lit("medium")).otherwise(F.lit("low"))


def recommended_action(predicted_type: Column) -> Column:
    pairs = []
    for k, v in vocab.RECOMMENDED_ACTIONS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), predicted_type), F.lit(vocab.DEFAULT_ACTION))
