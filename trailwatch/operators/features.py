"""Per-session behaviour features of the clean access log.

Two passes over the log, each keyed and ordered by ``(timestamp, session_id)``:

* the entity pass (per ``entity_id``, 5-day trailing frame): cold start, hour and
  duration deviation, rolling failure rate, novelty of resource and device,
  time since the previous event and travel speed;
* the IP pass (per ``source_ip``, 10-minute trailing frame): recent events,
  failures and distinct entities.

A row's trailing frame is every earlier row of the key whose timestamp is at most
the window older; rows tied in time are earlier when their ``session_id`` is
smaller, and the row itself is out.  Frames are computed with the distributed
prefix sums of :mod:`trailwatch.operators.sequence`, so no key is ever held by a
single task, and every sum over the frame is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailwatch import vocab
from trailwatch.functions.columns import epoch_micros, haversine_km, safe_log1p
from trailwatch.operators.sequence import (DEFAULT_BUCKET_MICROS, first_occurrence, neighbours, recent_sums,
                                           trailing_sums)
from trailwatch.session import dealt
from trailwatch.sources.tables import is_failure

US = "_us"
SECOND = 1_000_000

IDENTIFIER_COLUMNS = ("session_id", "event_id", "entity_id", "entity_type", "timestamp",
                      "resource_accessed", "source_ip", "auth_result", "device_fingerprint")

FEATURE_COLUMNS = (
    "is_cold_start", "prior_session_count", "new_resource_flag", "new_device_flag", "hour_zscore",
    "off_hours_flag", "time_gap_seconds", "geo_distance_km", "implied_speed_kmh", "duration_zscore",
    "auth_failure_flag", "rolling_failure_rate", "ip_recent_failure_count", "ip_recent_event_count",
    "ip_recent_distinct_entities", "log_prior_session_count", "log_time_gap_seconds",
    "log_implied_speed_kmh", "log_ip_recent_failure_count", "log_ip_recent_event_count",
    "log_ip_recent_distinct_entities", "resource_sensitive_flag",
)


def with_micros(log: DataFrame) -> DataFrame:
    return log if US in log.columns else log.withColumn(US, epoch_micros("timestamp"))


def _minute_of_day(ts: Column) -> Column:
    return (F.hour(ts) * 60 + F.minute(ts)).cast("long")


# ---------------------------------------------------------------------------
# Peer groups

def peer_group_stats(log: DataFrame) -> DataFrame:
    """Per entity type: mean and sample deviation of the integer hour and of duration, and failure share.

    Each deviation is raised to at least 1.0, and is 1.0 for a one-value group.
    Rows with a NULL type belong to no group.
    """
    return (
        log.filter(F.col("entity_type").isNotNull())
        .groupBy("entity_type")
        .agg(
            F.avg(F.hour("timestamp").cast("double")).alias("peer_hour_mean"),
            F.stddev_samp(F.hour("timestamp").cast("double")).alias("_hs"),
            F.avg("session_duration").alias("peer_duration_mean"),
            F.stddev_samp("session_duration").alias("_ds"),
            F.avg(is_failure().cast("double")).alias("peer_failure_rate"),
        )
        .select(
            "entity_type", "peer_hour_mean",
            F.greatest(F.coalesce(F.col("_hs"), F.lit(1.0)), F.lit(1.0)).alias("peer_hour_std"),
            "peer_duration_mean",
            F.greatest(F.coalesce(F.col("_ds"), F.lit(1.0)), F.lit(1.0)).alias("peer_duration_std"),
            "peer_failure_rate",
        )
    )


def _with_peer_baseline(rows: DataFrame, peers: DataFrame) -> DataFrame:
    """``rows`` with the peer baseline of the type on their entity's first row, or the defaults."""
    defaults = {"peer_hour_mean": vocab.DEFAULT_PEER_HOUR[0], "peer_hour_std": vocab.DEFAULT_PEER_HOUR[1],
                "peer_duration_mean": vocab.DEFAULT_PEER_DURATION[0], "peer_duration_std": vocab.DEFAULT_PEER_DURATION[1],
                "peer_failure_rate": vocab.DEFAULT_PEER_FAILURE_RATE}
    # The peer table has one row per entity type, a handful of rows.
    known = F.broadcast(peers.select(F.col("entity_type").alias("_peer_type"), *defaults))
    return rows.join(known, F.col("opening.entity_type") == F.col("_peer_type"), "left").withColumns(
        {c: F.when(F.col("_peer_type").isNotNull(), F.col(c)).otherwise(F.lit(value)) for c, value in defaults.items()})


# ---------------------------------------------------------------------------
# Entity pass

def entity_window_sums(log: DataFrame, window_seconds: int = vocab.ENTITY_WINDOW_SECONDS,
                       again: DataFrame | None = None, parts: int | None = None, **more: Sequence[str]) -> DataFrame:
    """Exact sums over each row's trailing entity frame.

    Returns ``session_id`` with the frame's row count ``n``, failures ``fails``,
    minute-of-day sum and sum of squares, and the count, sum and sum of squares
    of non-null durations (as decimals, so no precision is lost).  ``more`` are the
    ``carry``, ``previous`` and ``opening`` columns of :func:`trailing_sums`, as are ``again`` and ``parts``.
    """
    log = with_micros(log)
    dur = F.coalesce(F.col("session_duration").cast("decimal(18,3)"), F.lit(0).cast("decimal(18,3)"))
    values = {
        "n": F.lit(1).cast("long"),
        "fails": is_failure().cast("long"),
        "hm": _minute_of_day(F.col("timestamp")),
        "hm2": _minute_of_day(F.col("timestamp")) * _minute_of_day(F.col("timestamp")),
        "dn": F.col("session_duration").isNotNull().cast("long"),
        "ds": dur,
        "ds2": (dur * dur).cast("decimal(38,6)"),
    }
    sums = trailing_sums(log, ["entity_id"], US, "session_id", window_seconds * SECOND, values,
                         again=None if again is None else with_micros(again), parts=parts, **more)
    return sums.withColumnsRenamed({f"trail_{k}": k for k in values})


def _pop_std(n: Column, s: Column, s2: Column) -> Column:
    """Population deviation from exact count, sum and sum of squares."""
    nd = n.cast("decimal(20,0)")
    num = (nd * s2.cast("decimal(38,6)") - s.cast("decimal(38,6)") * s.cast("decimal(38,6)")).cast("double")
    var = num / (n.cast("double") * n.cast("double"))
    return F.sqrt(F.greatest(var, F.lit(0.0)))


def entity_window_features(log: DataFrame, window_seconds: int = vocab.ENTITY_WINDOW_SECONDS,
                           peers: DataFrame | None = None) -> DataFrame:
    """Cold start, hour and duration z-scores and rolling failure rate per session.

    ``peers`` is a peer_group_stats table; by default it is computed from ``log``.
    Pass a frozen one to score new data against a training-time baseline.
    """
    log = with_micros(log)
    rows = entity_window_sums(log, window_seconds, carry=["timestamp", "session_duration"], opening=["entity_type"])
    rows = _with_peer_baseline(rows, peer_group_stats(log) if peers is None else peers)
    return rows.select("session_id", *_window_columns())


def entity_features(log: DataFrame, window_seconds: int = vocab.ENTITY_WINDOW_SECONDS,
                    peers: DataFrame | None = None, carry: Sequence[str] = (), again: DataFrame | None = None,
                    parts: int | None = None) -> DataFrame:
    """All features by entity in one pass over the log, with the columns of it named in ``carry``.

    Where ``log`` is costly to compute, ``again`` may name a table of the same sessions for the steps that read them again.
    ``parts`` tasks share the rows, by default as many as the session sets.
    """
    log = with_micros(log)
    needed = dict.fromkeys([*carry, "timestamp", "session_duration", US, "geo_lat", "geo_lon"])
    rows = entity_window_sums(log, window_seconds, again, parts, carry=list(needed), previous=["geo_lat", "geo_lon"],
                              opening=["entity_type"])
    rows = _with_peer_baseline(rows, peer_group_stats(log) if peers is None else peers)
    rows = rows.select("session_id", *carry, *_window_columns(), *_travel_columns())
    return _with_novelty(rows, log if again is None else again, parts)


def _window_columns() -> list[Column]:
    """The features that compare a session with its entity's trailing sums, or with its peers."""
    n = F.col("n")
    cold = n < vocab.COLD_START_MIN_SESSIONS
    x_hour = F.hour("timestamp") + F.minute("timestamp") / 60.0
    own_hour_mean = F.col("hm").cast("double") / n / 60.0
    own_hour_std = F.greatest(_pop_std(n, F.col("hm"), F.col("hm2")) / 60.0, F.lit(1.0))
    hour_mean = F.when(cold, F.col("peer_hour_mean")).otherwise(own_hour_mean)
    hour_std = F.when(cold, F.col("peer_hour_std")).otherwise(own_hour_std)
    hour_z = F.abs(x_hour - hour_mean) / hour_std

    dn = F.col("dn")
    use_peer_dur = cold | (dn == 0)
    own_dur_mean = F.col("ds").cast("double") / dn
    own_dur_std = F.greatest(_pop_std(dn, F.col("ds"), F.col("ds2")), F.lit(1.0))
    dur_mean = F.when(use_peer_dur, F.col("peer_duration_mean")).otherwise(own_dur_mean)
    dur_std = F.when(use_peer_dur, F.col("peer_duration_std")).otherwise(own_dur_std)
    dur_z = F.abs(F.col("session_duration") - dur_mean) / dur_std

    fail_rate = F.when(n > 0, F.col("fails").cast("double") / n).otherwise(F.col("peer_failure_rate"))
    return [
        n.alias("prior_session_count"),
        cold.cast("int").alias("is_cold_start"),
        hour_z.alias("hour_zscore"),
        (hour_z > vocab.OFF_HOURS_Z).cast("int").alias("off_hours_flag"),
        dur_z.alias("duration_zscore"),
        fail_rate.alias("rolling_failure_rate"),
    ]


def novelty_flags(log: DataFrame) -> DataFrame:
    """First-ever use of a resource and of a device fingerprint per entity.

    Seen values never expire and failed attempts count as seen.  A NULL resource
    matches an earlier NULL; a NULL fingerprint is never new and marks nothing.
    """
    return _with_novelty(log.select("session_id"), log)


def _with_novelty(rows: DataFrame, log: DataFrame, parts: int | None = None) -> DataFrame:
    used = with_micros(log).select("session_id", "entity_id", US, F.explode(F.array(
        F.struct(F.lit("resource").alias("kind"), F.col("resource_accessed").alias("value")),
        F.struct(F.lit("device").alias("kind"), F.col("device_fingerprint").alias("value")))).alias("used"))
    used = used.where((F.col("used.kind") == "resource") | F.col("used.value").isNotNull())
    first = used.groupBy("entity_id", "used").agg(F.min(F.struct(US, "session_id")).alias("first"))
    first = dealt(first.select("first.session_id", "used"), parts, "session_id")
    flags = first.groupBy("session_id").agg(
        F.max((F.col("used.kind") == "resource").cast("int")).alias("new_resource_flag"),
        F.max((F.col("used.kind") == "device").cast("int")).alias("new_device_flag"))
    return dealt(rows, parts, "session_id").join(flags, "session_id", "left").fillna(0, ["new_resource_flag", "new_device_flag"])


def previous_event_features(log: DataFrame, bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """Seconds since the entity's previous event, distance from its location and implied speed."""
    rows = neighbours(with_micros(log), ["entity_id"], US, "session_id", ["geo_lat", "geo_lon"],
                      bucket_micros=bucket_micros, carry=[US, "geo_lat", "geo_lon"])
    return rows.select("session_id", *_travel_columns())


def _travel_columns() -> list[Column]:
    gap = (F.col(US) - F.col(f"prev.{US}")).cast("double") / SECOND
    dist = haversine_km(F.col("prev.geo_lat"), F.col("prev.geo_lon"), F.col("geo_lat"), F.col("geo_lon"))
    speed = F.when(dist.isNotNull(), dist / F.greatest(gap / 3600.0, F.lit(1e-6)))
    return [gap.alias("time_gap_seconds"), dist.alias("geo_distance_km"), speed.alias("implied_speed_kmh")]


# ---------------------------------------------------------------------------
# IP pass

def ip_event_counts(log: DataFrame, window_seconds: int = vocab.IP_WINDOW_SECONDS) -> DataFrame:
    """Recent events and failures per source IP, without the distinct entities."""
    counts = {"n": F.lit(1).cast("long"), "fails": is_failure().cast("long")}
    sums = recent_sums(with_micros(log), ["source_ip"], US, "session_id", window_seconds * SECOND, counts)
    return sums.withColumnsRenamed({"trail_n": "ip_recent_event_count", "trail_fails": "ip_recent_failure_count"})


def ip_window_features(log: DataFrame, window_seconds: int = vocab.IP_WINDOW_SECONDS, carry: Sequence[str] = (),
                       parts: int | None = None) -> DataFrame:
    """Recent events, failures and exact distinct entities per source IP, with the columns of ``log`` named in ``carry``.

    Distinct entities use runs of each (IP, entity) pair: a row opens a run when the
    pair's previous row is more than the window older, and closes one when the pair's next row is
    more than the window newer.  The distinct count in a
    frame is the runs opened before the row minus the runs closed before the frame.
    """
    w = window_seconds * SECOND
    opens = F.col("prev_time").isNull() | (F.col("prev_time") < F.col(US) - w)
    closes = F.col("next_time").isNull() | (F.col("next_time") > F.col(US) + w)
    counts = {"n": F.lit(1).cast("long"), "fails": is_failure().cast("long")}
    sums = recent_sums(with_micros(log), ["source_ip"], US, "session_id", w, {**counts, "runs": opens.cast("long")},
                       {**counts, "runs": closes.cast("long")}, carry, within=["entity_id"], parts=parts)
    return sums.withColumnsRenamed({"trail_n": "ip_recent_event_count", "trail_fails": "ip_recent_failure_count",
                                    "trail_runs": "ip_recent_distinct_entities"})


# ---------------------------------------------------------------------------
# Row flags and compressed forms

def flag_columns() -> list[Column]:
    return [
        is_failure().cast("int").alias("auth_failure_flag"),
        F.coalesce(F.col("resource_accessed").isin(*vocab.SENSITIVE_RESOURCES), F.lit(False))
        .cast("int").alias("resource_sensitive_flag"),
    ]


def event_flags(log: DataFrame) -> DataFrame:
    return log.select("session_id", *flag_columns())


def log_columns() -> list[Column]:
    return [
        safe_log1p(F.col("prior_session_count")).alias("log_prior_session_count"),
        safe_log1p(F.col("time_gap_seconds")).alias("log_time_gap_seconds"),
        safe_log1p(F.col("implied_speed_kmh"), cap=vocab.SPEED_CAP_KMH).alias("log_implied_speed_kmh"),
        safe_log1p(F.col("ip_recent_failure_count")).alias("log_ip_recent_failure_count"),
        safe_log1p(F.col("ip_recent_event_count")).alias("log_ip_recent_event_count"),
        safe_log1p(F.col("ip_recent_distinct_entities")).alias("log_ip_recent_distinct_entities"),
    ]


def feature_matrix(log: DataFrame, entity_window_seconds: int = vocab.ENTITY_WINDOW_SECONDS,
                   ip_window_seconds: int = vocab.IP_WINDOW_SECONDS, peers: DataFrame | None = None,
                   parts: int | None = None) -> DataFrame:
    """The full per-session feature table: identifiers plus 22 feature columns.

    The rows go through one pass by source IP and one by entity and take their columns along, so
    none is joined back to the log.  ``parts`` tasks share them, by default as many as the session sets.
    """
    log = with_micros(log)
    event = [c for c in (*IDENTIFIER_COLUMNS, "session_duration", "geo_lat", "geo_lon") if c != "session_id"]
    by_ip = ip_window_features(log, ip_window_seconds, event, parts)
    counts = [c for c in by_ip.columns if c.startswith("ip_")]
    rows = entity_features(by_ip, entity_window_seconds, peer_group_stats(log) if peers is None else peers,
                           carry=[c for c in IDENTIFIER_COLUMNS if c != "session_id"] + counts, again=log, parts=parts)
    return rows.select("*", *flag_columns(), *log_columns()).select(*IDENTIFIER_COLUMNS, *FEATURE_COLUMNS)


def model_vector_columns() -> list[Column]:
    """The fifteen model inputs in order, NULL as 0, as doubles."""
    return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in vocab.MODEL_FEATURES]


def model_input(features: DataFrame) -> DataFrame:
    """``session_id`` and the fifteen inputs as an ordered array of doubles."""
    return features.select("session_id", F.array(*model_vector_columns()).alias("features"))


def new_device_travel(log: DataFrame, window_seconds: int = vocab.ENTITY_WINDOW_SECONDS) -> DataFrame:
    """Sessions where an entity out of cold start shows a device fingerprint for the first time, with their travel."""
    log = with_micros(log)
    event = ["entity_id", "timestamp", "source_ip", "device_fingerprint"]
    rows = entity_window_sums(log, window_seconds, carry=[*event, US, "geo_lat", "geo_lon"], previous=["geo_lat", "geo_lon"])
    first = first_occurrence(log.where(F.col("device_fingerprint").isNotNull()),
                             ["entity_id", "device_fingerprint"], US, "session_id", "new_device_flag")
    return rows.where(F.col("n") >= vocab.COLD_START_MIN_SESSIONS).join(first, "session_id").select(
        "session_id", *event, *_travel_columns())


def new_device_rule(log: DataFrame, window_seconds: int = vocab.ENTITY_WINDOW_SECONDS) -> DataFrame:
    return new_device_travel(log, window_seconds).select("session_id", "entity_id")
