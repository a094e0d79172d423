"""Labelled attack injection: turn requested attack episodes into log rows.

An unlabelled log cannot train or test a detector.  These operators add
labelled attack traffic shaped like seven known patterns to the user's own
log, targeting the user's own entities.  An episode is one row of an episode
table (``episode_id``, ``pattern``, ``entity_id``, ``anchor_ts``) joined to the
target's profile; each pattern expands episodes into rows with
``explode(sequence(...))``.

Every random draw is a seeded hash of (episode, step, purpose), so the output
depends only on the seed and the inputs, never on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailwatch import schemas, vocab
from trailwatch.functions.columns import epoch_micros, fingerprint, haversine_km, micros_to_ts
from trailwatch.operators.evaluation import attach_one_row
from trailwatch.operators.ranking import global_row_number

DEFAULT_SEED = 42
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
FAR_KM = 3000.0
ROW_COLUMNS = tuple(c for c in schemas.ACCESS_LOG_COLUMNS if c != "session_id")

# Commands an injected session runs, per pattern.
COMMANDS = {
    "brute_force": "login",
    "credential_stuffing": "login",
    "impossible_travel": "login|view|logout",
    "lateral_movement": "login|enumerate|connect|copy|logout",
    "device_spoofing": "login|view|logout",
    "low_and_slow_exfiltration": "login|query|export|logout",
    "insider_drift": "login|browse|download|logout",
}


def normalized_pattern(col: Column) -> Column:
    """Trimmed, lower-cased, inner spaces as underscores."""
    return F.regexp_replace(F.lower(F.trim(col)), " ", "_")


# ---------------------------------------------------------------------------
# Seeded draws

def u(seed: int, *parts) -> Column:
    """Uniform draw in [0, 1) from a seeded hash of ``parts`` (columns or literals)."""
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / float(2 ** 53)


def between(lo: float, hi: float, draw: Column) -> Column:
    return F.lit(float(lo)) + F.lit(float(hi - lo)) * draw


def int_between(lo: int, hi: int, draw: Column) -> Column:
    """Integer uniform in [lo, hi], both included."""
    return (F.lit(lo) + F.floor(draw * F.lit(hi - lo + 1))).cast("int")


def pick(arr: Column, draw: Column) -> Column:
    """A uniformly chosen element, NULL for a NULL or empty array."""
    n = F.size(F.coalesce(arr, F.array()))
    return F.when(n > 0, F.element_at(arr, (F.floor(draw * n) + 1).cast("int")))


def shuffled(arr: Column, seed: int, key: Column) -> Column:
    """The array's elements in a seeded hash order."""
    keyed = F.transform(arr, lambda e: F.struct(F.xxhash64(F.lit(seed), key, e).alias("k"), e.alias("v")))
    return F.transform(F.array_sort(keyed), lambda s: s["v"])


def shift(ts: Column, micros: Column) -> Column:
    return micros_to_ts(epoch_micros(ts) + micros.cast("long"))


def fresh_ip(seed: int, key: Column, purpose: str, attempt: int = 0) -> Column:
    """An address in the reserved 240.0.0.0/4 block drawn from a hash."""
    h = F.xxhash64(F.lit(int(seed)), key, F.lit(purpose), F.lit(attempt))

    def octet(shift_bits: int, mod: int) -> Column:
        return F.pmod(F.shiftright(h, shift_bits), F.lit(mod))

    return F.format_string("%d.%d.%d.%d", F.lit(240) + octet(0, 16), octet(8, 256), octet(16, 256),
                           octet(24, 254) + 1)


def new_mac(seed: int, key: Column, purpose: str) -> Column:
    """A locally administered MAC address drawn from a hash."""
    hx = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string"), F.lit(purpose)))
    return F.concat_ws(":", F.lit("02"), *[F.substring(hx, i, 2) for i in range(1, 11, 2)])


def event_uuid(seed: int, key: Column) -> Column:
    hx = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string"), F.lit("event")))
    return F.concat_ws("-", F.substring(hx, 1, 8), F.substring(hx, 9, 4), F.substring(hx, 13, 4),
                       F.substring(hx, 17, 4), F.substring(hx, 21, 12))


# ---------------------------------------------------------------------------
# Inputs shared by the patterns

def profile_devices(devices: Column) -> Column:
    return F.coalesce(devices, F.array().cast("array<struct<os:string,mac:string,protocol:string>>"))


def log_cities(log: DataFrame) -> DataFrame:
    """One row: ``cities``, the log's distinct (city, country) with mean coordinates to 4 decimals.

    Bounded by geography, not by the log size.
    """
    per = (log.filter(F.col("geo_city").isNotNull() & F.col("geo_lat").isNotNull() & F.col("geo_lon").isNotNull())
           .groupBy("geo_city", "geo_country")
           .agg(F.round(F.avg("geo_lat"), 4).alias("lat"), F.round(F.avg("geo_lon"), 4).alias("lon")))
    return per.agg(F.array_sort(F.collect_list(F.struct(F.col("geo_city").alias("city"),
                                                        F.col("geo_country").alias("country"), "lat", "lon")))
                   .alias("cities"))


def catalog_lists(catalog: DataFrame) -> DataFrame:
    """One row: all catalog resources, and per entity type its resources (a fixed vocabulary)."""
    per_type = catalog.groupBy("entity_type").agg(F.array_sort(F.collect_list("resource")).alias("r"))
    return per_type.agg(F.map_from_entries(F.collect_list(F.struct("entity_type", "r"))).alias("type_resources"),
                        F.array_sort(F.flatten(F.collect_list("r"))).alias("all_resources"))


def log_facts(log: DataFrame) -> DataFrame:
    """One row: first and last timestamp and the number of distinct dates of the log."""
    return log.agg(F.min("timestamp").alias("log_start"), F.max("timestamp").alias("log_end"),
                   F.countDistinct(F.to_date("timestamp")).alias("log_days"))


def valid_requests(requests: DataFrame, profiles: DataFrame, pattern: str | None = None) -> DataFrame:
    """Requests with a known pattern, a profiled entity and an anchor, joined to the profile.

    Returns ``episode_id`` (the request id), ``pattern`` and ``anchor_ts`` with
    the profile columns.
    """
    req = requests.select(F.col("request_id").alias("episode_id"), normalized_pattern(F.col("pattern"))
                          .alias("pattern"), "entity_id", "anchor_ts")
    req = req.filter(F.col("anchor_ts").isNotNull() & F.col("pattern").isin(*vocab.ATTACK_TYPES))
    if pattern is not None:
        req = req.filter(F.col("pattern") == F.lit(pattern))
    return req.join(profiles.select("entity_id", *schemas.PROFILE_COLUMNS), "entity_id", "inner")


# ---------------------------------------------------------------------------
# Row assembly

def _location(loc: Column) -> dict:
    return {"geo_city": loc["city"], "geo_country": loc["country"], "geo_lat": F.round(loc["lat"], 4),
            "geo_lon": F.round(loc["lon"], 4)}


def _device(dev: Column) -> dict:
    return {"device_os": dev["os"], "device_mac": dev["mac"], "protocol": dev["protocol"],
            "device_fingerprint": F.when(dev.isNotNull(), fingerprint(dev["os"], dev["mac"], dev["protocol"]))}


def _rows(df: DataFrame, seed: int, pattern: str, values: dict) -> DataFrame:
    """Select the episode id, step, every log column but ``session_id``, and the label."""
    key = F.concat_ws(":", F.col("episode_id").cast("string"), F.col("step").cast("string"))
    base = {
        "event_id": event_uuid(seed, key),
        "entity_id": F.col("entity_id"),
        "entity_type": F.col("entity_type"),
        "auth_method": F.coalesce(F.col("typical_auth"), F.lit("password")),
        "command_sequence": F.lit(COMMANDS[pattern]),
        "source_ip": fresh_ip(seed, key, "ip"),
    }
    base.update(values)
    return df.select("episode_id", F.col("step").cast("int").alias("step"),
                     *[base[c].alias(c) for c in ROW_COLUMNS], F.lit(pattern).alias("label"))


def _steps(df: DataFrame, n: Column) -> DataFrame:
    return df.withColumn("_n", n).filter(F.col("_n") > 0) \
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))


def _new_device(seed: int, key: Column, known: Column, purpose: str) -> Column:
    """A device whose fingerprint is not among ``known`` fingerprints."""
    def cand(i: int) -> Column:
        return F.struct(pick(F.col("log_systems"), u(seed, key, purpose, "os", i))
                        .alias("os"), new_mac(seed, key, f"{purpose}-{i}").alias("mac"),
                        pick(F.col("log_protocols"), u(seed, key, purpose, "pr", i))
                        .alias("protocol"))
    c0, c1 = cand(0), cand(1)
    seen = F.array_contains(known, fingerprint(c0["os"], c0["mac"], c0["protocol"]))
    return F.when(seen, c1).otherwise(c0)


def _known_fps(devices: Column) -> Column:
    return F.transform(profile_devices(devices), lambda d: fingerprint(d["os"], d["mac"], d["protocol"]))


# ---------------------------------------------------------------------------
# Patterns

def brute_force(ep: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """15-60 failures from one address and one unseen device over 30-300 s; the last may succeed."""
    e = F.col("episode_id")
    rows = _steps(ep, int_between(15, 60, u(seed, e, "n")))
    window = between(30, 300, u(seed, e, "window")) * SECOND
    last_ok = u(seed, e, "last") < 0.3
    dev = _new_device(seed, e, _known_fps(F.col("device_fingerprints")), "dev")
    result = F.when((F.col("step") == F.col("_n") - 1) & last_ok, F.lit("success")).otherwise(F.lit("failure"))
    return _rows(rows, seed, "brute_force", {
        "timestamp": shift(F.col("anchor_ts"), F.floor(F.col("step") * window / F.col("_n"))),
        "source_ip": fresh_ip(seed, e.cast("string"), "ip"),
        **_location(pick(F.col("home_locations"), u(seed, e, "home"))),
        "resource_accessed": pick(F.col("resource_pool"), u(seed, e, F.col("step"), "res")),
        "auth_method": F.lit("password"),
        "auth_result": result,
        "session_duration": F.round(between(1, 5, u(seed, e, F.col("step"), "dur")), 1),
        **_device(dev),
    })


def _far_city(cities: Column, home: Column, draw: Column) -> Column:
    far = F.filter(cities, lambda c: F.coalesce(haversine_km(home["lat"], home["lon"], c["lat"], c["lon"]) > FAR_KM,
                                                F.lit(False)))
    return F.when(F.size(far) > 0, pick(far, draw)).otherwise(pick(cities, draw))


def impossible_travel(ep: DataFrame, cities: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """A home login, then one more than 3,000 km away 5-90 minutes later on an unseen device."""
    e = F.col("episode_id")
    rows = _steps(attach_one_row(ep, cities), F.lit(2))
    home = pick(F.col("home_locations"), u(seed, e, "home"))
    away = _far_city(F.col("cities"), home, u(seed, e, "city"))
    first = F.col("step") == 0
    loc = F.when(first, home).otherwise(away)
    known = pick(profile_devices(F.col("device_fingerprints")), u(seed, e, "known"))
    dev = F.when(first, known).otherwise(_new_device(seed, e, _known_fps(F.col("device_fingerprints")), "dev"))
    offset = F.when(first, F.lit(0)).otherwise(F.floor(between(5, 90, u(seed, e, "gap")) * MINUTE))
    return _rows(rows, seed, "impossible_travel", {
        "timestamp": shift(F.col("anchor_ts"), offset),
        **_location(loc),
        "resource_accessed": pick(F.col("resource_pool"), u(seed, e, F.col("step"), "res")),
        "auth_result": F.lit("success"),
        "session_duration": F.round(between(60, 900, u(seed, e, F.col("step"), "dur")), 1),
        **_device(dev),
    })


def next_prime(n: int) -> int:
    def is_prime(k: int) -> bool:
        if k < 2:
            return False
        i = 2
        while i * i <= k:
            if k % i == 0:
                return False
            i += 1
        return True
    k = max(2, n)
    while not is_prime(k):
        k += 1
    return k


def numbered_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles with ``victim_index`` 0..P-1 in a fixed hash order of the entity id.

    Numbered range by range, so no task holds all profiles.
    """
    h = F.xxhash64(F.lit(7), F.col("entity_id"))
    ranked = global_row_number(profiles.withColumn("_h", h), [F.col("_h").asc(), F.col("entity_id").asc()], name="_rn")
    return ranked.withColumn("victim_index", F.col("_rn") - 1).drop("_rn", "_h")


def credential_stuffing(ep: DataFrame, victims: DataFrame, cities: DataFrame, n_profiles: int,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """20-80 distinct victims (at most all profiles) from 1-3 addresses over 300-1,800 s; 5% succeed.

    Victims are the first indices of a seeded affine permutation modulo a prime
    at least the profile count, joined to the numbered profiles (``victims``,
    see :func:`numbered_profiles`): no episode is paired with every profile.
    """
    n_profiles = max(int(n_profiles), 1)
    e = F.col("episode_id")
    p = next_prime(n_profiles)
    n = F.least(int_between(20, 80, u(seed, e, "n")), F.lit(n_profiles))
    a = F.lit(1) + F.floor(u(seed, e, "a") * (p - 1)).cast("long")
    b = F.floor(u(seed, e, "b") * p).cast("long")
    cand = ep.select("episode_id", "anchor_ts", "log_systems", "log_protocols", n.alias("_n"), a.alias("_a"), b.alias("_b"))
    cand = cand.withColumn("_i", F.explode(F.sequence(F.lit(0), F.least(F.lit(p), F.col("_n") * 8 + 64) - 1)))
    cand = cand.withColumn("victim_index", F.pmod(F.col("_a") * F.col("_i") + F.col("_b"), F.lit(p))) \
        .filter(F.col("victim_index") < n_profiles)
    from pyspark.sql import Window

    # Per episode at most min(p, 8n + 64) candidates: a bounded window.
    cand = cand.withColumn("step", F.row_number().over(Window.partitionBy("episode_id").orderBy("_i")) - 1) \
        .filter(F.col("step") < F.col("_n"))
    rows = cand.join(victims, "victim_index", "inner")
    rows = attach_one_row(rows, cities)
    window = between(300, 1800, u(seed, e, "window")) * SECOND
    k = int_between(1, 3, u(seed, e, "k_ips"))
    ip_slot = F.floor(u(seed, e, F.col("step"), "ip_slot") * k)
    ok = u(seed, e, F.col("step"), "ok") < 0.05
    dev = _new_device(seed, F.concat_ws(":", e.cast("string"), F.col("step").cast("string")),
                      _known_fps(F.col("device_fingerprints")), "dev")
    return _rows(rows, seed, "credential_stuffing", {
        "timestamp": shift(F.col("anchor_ts"), F.floor(F.col("step") * window / F.col("_n"))),
        "source_ip": fresh_ip(seed, F.concat_ws(":", e.cast("string"), ip_slot.cast("string")), "ip"),
        **_location(pick(F.col("cities"), u(seed, e, F.col("step"), "city"))),
        "resource_accessed": pick(F.col("resource_pool"), u(seed, e, F.col("step"), "res")),
        "auth_method": F.lit("password"),
        "auth_result": F.when(ok, F.lit("success")).otherwise(F.lit("failure")),
        "session_duration": F.round(between(1, 5, u(seed, e, F.col("step"), "dur")), 1),
        **_device(dev),
    })


def lateral_movement(ep: DataFrame, catalog: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """4-9 distinct out-of-pool resources of the entity's type, hops 2-8 minutes apart (drawn per hop)."""
    e = F.col("episode_id")
    rows = attach_one_row(ep, catalog)
    own = F.coalesce(F.try_element_at(F.col("type_resources"), F.col("entity_type")), F.array().cast("array<string>"))
    cands = shuffled(F.array_except(own, F.coalesce(F.col("resource_pool"), F.array().cast("array<string>"))), seed, e)
    rows = rows.withColumn("_cands", cands)
    rows = _steps(rows, F.least(int_between(4, 9, u(seed, e, "n")), F.size("_cands")))
    offset = F.floor(F.col("step") * between(2, 8, u(seed, e, F.col("step"), "hop")) * MINUTE)
    return _rows(rows, seed, "lateral_movement", {
        "timestamp": shift(F.col("anchor_ts"), offset),
        **_location(pick(F.col("home_locations"), u(seed, e, "home"))),
        "resource_accessed": F.element_at(F.col("_cands"), F.col("step") + 1),
        "auth_result": F.lit("success"),
        "session_duration": F.round(between(30, 300, u(seed, e, F.col("step"), "dur")), 1),
        **_device(pick(profile_devices(F.col("device_fingerprints")), u(seed, e, "known"))),
    })


def device_spoofing(ep: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One success from a device claiming another OS than the first known device, with an unseen MAC."""
    e = F.col("episode_id")
    rows = _steps(ep.filter(F.size(profile_devices(F.col("device_fingerprints"))) > 0), F.lit(1))
    first_os = F.element_at(F.col("device_fingerprints"), 1)["os"]
    oses = F.array_remove(F.col("log_systems"), F.coalesce(first_os, F.lit("")))
    macs = F.transform(F.col("device_fingerprints"), lambda d: d["mac"])
    mac0, mac1 = new_mac(seed, e, "spoof-0"), new_mac(seed, e, "spoof-1")
    dev = F.struct(pick(oses, u(seed, e, "os")).alias("os"),
                   F.when(F.array_contains(macs, mac0), mac1).otherwise(mac0).alias("mac"),
                   pick(F.col("log_protocols"), u(seed, e, "proto")).alias("protocol"))
    return _rows(rows, seed, "device_spoofing", {
        "timestamp": F.col("anchor_ts"),
        **_location(pick(F.col("home_locations"), u(seed, e, "home"))),
        "resource_accessed": pick(F.col("resource_pool"), u(seed, e, "res")),
        "auth_result": F.lit("success"),
        "session_duration": F.round(between(30, 300, u(seed, e, "dur")), 1),
        **_device(dev),
    })


def slow_exfiltration(ep: DataFrame, catalog: DataFrame, facts: DataFrame, seed: int = DEFAULT_SEED,
                      n_days: int = 14) -> DataFrame:
    """One out-of-pool access a day for up to 14 days, durations a + d x b growing day by day."""
    e = F.col("episode_id")
    rows = attach_one_row(attach_one_row(ep, catalog), facts)
    rows = _steps(rows, F.least(F.lit(n_days), F.col("log_days")).cast("int"))
    outside = F.array_except(F.col("all_resources"), F.coalesce(F.col("resource_pool"), F.array().cast("array<string>")))
    offset = F.col("step").cast("long") * DAY + F.floor(between(0, 4, u(seed, e, F.col("step"), "hour")) * HOUR)
    dur = between(20, 60, u(seed, e, "a")) + F.col("step") * between(2, 6, u(seed, e, F.col("step"), "b"))
    return _rows(rows, seed, "low_and_slow_exfiltration", {
        "timestamp": shift(F.col("anchor_ts"), offset),
        **_location(pick(F.col("home_locations"), u(seed, e, "home"))),
        "resource_accessed": pick(outside, u(seed, e, F.col("step"), "res")),
        "auth_result": F.lit("success"),
        "session_duration": F.round(dur, 1),
        **_device(pick(profile_devices(F.col("device_fingerprints")), u(seed, e, "known"))),
    })


def insider_drift(ep: DataFrame, catalog: DataFrame, facts: DataFrame, seed: int = DEFAULT_SEED,
                  n_days: int = 20) -> DataFrame:
    """A daily habit (60% of days) that after 30% of the span may reach 1-3 resources outside the pool."""
    e = F.col("episode_id")
    rows = attach_one_row(attach_one_row(ep, catalog), facts)
    rows = rows.withColumn("_d", F.least(F.lit(n_days), F.col("log_days")).cast("int"))
    rows = _steps(rows, F.col("_d")).filter(u(seed, e, F.col("step"), "active") < 0.6)
    pool = F.coalesce(F.col("resource_pool"), F.array().cast("array<string>"))
    outside = shuffled(F.array_except(F.col("all_resources"), pool), seed, e)
    drift = F.slice(outside, 1, int_between(1, 3, u(seed, e, "k")))
    late = F.col("step") >= F.col("_d") * 0.3
    choices = F.when(late, F.concat(pool, drift)).otherwise(F.when(F.size(pool) > 0, pool).otherwise(drift))
    start = F.coalesce(F.col("active_hours.start_hour"), F.lit(8))
    end = F.coalesce(F.col("active_hours.end_hour"), F.lit(18))
    always = (F.col("active_hours").isNull() | ((start <= 0) & (end >= 24)))
    lo = F.when(always, F.lit(8)).otherwise(start)
    hi = F.when(always, F.lit(18)).otherwise(F.when(end > start, end).otherwise(end + 24))
    hour = lo + (hi - lo) * u(seed, e, F.col("step"), "hour")
    day0 = F.date_trunc("day", F.col("anchor_ts")).cast("timestamp_ntz")
    offset = F.col("step").cast("long") * DAY + F.floor(hour * HOUR)
    return _rows(rows, seed, "insider_drift", {
        "timestamp": shift(day0, offset),
        **_location(pick(F.col("home_locations"), u(seed, e, "home"))),
        "resource_accessed": pick(choices, u(seed, e, F.col("step"), "res")),
        "auth_result": F.lit("success"),
        "session_duration": F.round(between(120, 900, u(seed, e, F.col("step"), "dur")), 1),
        **_device(pick(profile_devices(F.col("device_fingerprints")), u(seed, e, "known"))),
    })


# ---------------------------------------------------------------------------
# Episodes

def log_devices(log: DataFrame, most: int = 20) -> DataFrame:
    """One row: the most frequent operating systems and protocols of the log, for devices that injected events show."""
    def frequent(column: str) -> DataFrame:
        top = log.filter(F.col(column).isNotNull()).groupBy(column).count().orderBy(F.desc("count"), column).limit(most)
        return top.agg(F.array_sort(F.collect_list(column)).alias("found"))

    systems = frequent("device_os").select(F.array_union("found", F.array(F.lit("unknown"))).alias("log_systems"))
    protocols = frequent("protocol").select(F.when(F.size("found") > 0, F.col("found")).otherwise(
        F.array(F.lit("unknown"))).alias("log_protocols"))
    return systems.crossJoin(protocols)


class InjectionInputs:
    """The small tables every pattern draws from, built once from the log, profiles and catalog."""

    def __init__(self, log: DataFrame, profiles: DataFrame, catalog: DataFrame):
        self.log = log
        self.profiles = profiles
        self.cities = log_cities(log)
        self.catalog = catalog_lists(catalog)
        self.facts = log_facts(log)
        self.devices = log_devices(log)
        self._n_profiles: int | None = None
        self._numbered: DataFrame | None = None

    @property
    def n_profiles(self) -> int:
        if self._n_profiles is None:
            self._n_profiles = int(self.numbered.count())
        return self._n_profiles

    @property
    def numbered(self) -> DataFrame:
        """Profiles numbered 0..P-1, stored once since several patterns join to them."""
        if self._numbered is None:
            from trailwatch.session import checkpoint_root

            checkpoint_root(self.profiles.sparkSession)
            self._numbered = numbered_profiles(
                self.profiles.select("entity_id", *schemas.PROFILE_COLUMNS)).checkpoint()
        return self._numbered


def expand(pattern: str, episodes: DataFrame, inputs: InjectionInputs, seed: int = DEFAULT_SEED) -> DataFrame:
    """Rows of one pattern for episodes already joined to their target's profile."""
    ep = episodes.filter(F.col("pattern") == F.lit(pattern)).crossJoin(F.broadcast(inputs.devices))
    if pattern == "brute_force":
        return brute_force(ep, seed)
    if pattern == "impossible_travel":
        return impossible_travel(ep, inputs.cities, seed)
    if pattern == "credential_stuffing":
        return credential_stuffing(ep, inputs.numbered, inputs.cities, inputs.n_profiles, seed)
    if pattern == "lateral_movement":
        return lateral_movement(ep, inputs.catalog, seed)
    if pattern == "device_spoofing":
        return device_spoofing(ep, seed)
    if pattern == "low_and_slow_exfiltration":
        return slow_exfiltration(ep, inputs.catalog, inputs.facts, seed)
    if pattern == "insider_drift":
        return insider_drift(ep, inputs.catalog, inputs.facts, seed)
    raise ValueError(f"unknown pattern {pattern!r}")


def ensure_unused_ips(rows: DataFrame, log: DataFrame, seed: int = DEFAULT_SEED, attempts: int = 3) -> DataFrame:
    """Replace any injected address that the log already uses by a further draw not in the log."""
    key = F.concat_ws(":", F.col("episode_id").cast("string"), F.col("source_ip"))
    cands = rows.select("episode_id", "step", "source_ip",
                        F.posexplode(F.array(F.col("source_ip"), *[fresh_ip(seed, key, "retry", i)
                                                                   for i in range(attempts)])).alias("_k", "_ip"))
    used = log.select(F.col("source_ip").alias("_ip")).distinct()
    free = cands.join(used, "_ip", "left_anti").groupBy("episode_id", "step", "source_ip") \
        .agg(F.min(F.struct("_k", "_ip"))["_ip"].alias("_free"))
    return rows.join(free, ["episode_id", "step", "source_ip"], "left") \
        .withColumn("source_ip", F.coalesce("_free", "source_ip")).drop("_free")


def inject_requests(requests: DataFrame, inputs: InjectionInputs, pattern: str | None = None,
                    seed: int = DEFAULT_SEED) -> DataFrame:
    """Rows of every valid request (optionally of one pattern), keyed by ``episode_id`` and ``step``."""
    ep = valid_requests(requests, inputs.profiles, pattern)
    patterns = [pattern] if pattern else list(vocab.ATTACK_TYPES)
    out = None
    for p in patterns:
        part = expand(p, ep, inputs, seed)
        out = part if out is None else out.unionByName(part)
    return ensure_unused_ips(out, inputs.log, seed)


def episode_log(requests: DataFrame, rows: DataFrame) -> DataFrame:
    """Per request that produced rows: normalized pattern, row count and anchor."""
    counts = rows.groupBy(F.col("episode_id").alias("request_id")).agg(F.count(F.lit(1)).alias("n_events"))
    req = requests.select("request_id", normalized_pattern(F.col("pattern")).alias("pattern"), "anchor_ts")
    return req.join(counts, "request_id", "inner").select("request_id", "pattern", "n_events", "anchor_ts")
