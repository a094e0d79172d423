"""Per-key ordered computations that stay distributed when one key is huge.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so a key
holding a third of the log becomes a third of the job in one task.  The helpers
here partition by ``(key, time bucket)`` instead and stitch the buckets together
with small per-bucket aggregates:

* :func:`trailing_sums` gives, for each row, the sum over its earlier rows (in
  ``(time, id)`` order) minus the sum over the rows older than a window: a
  trailing-window sum whose frame holds every earlier row at most ``window``
  older, ties included, the row itself excluded.
* :func:`recent_sums` gives the same for windows so short that a task can also hold
  the window before its bucket, and then needs one shuffle and no stitching.
* :func:`neighbours` gives the previous and/or next row of the same key.
* :func:`overtaken` marks rows that a newer row of the same key came before.

All are exact for any bucket size; the bucket only sets the task grain.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailwatch.session import dealt

DEFAULT_BUCKET_MICROS = 60 * 1_000_000


def _bucket(t: Column, bucket_micros: int) -> Column:
    return F.floor(t / F.lit(bucket_micros)).cast("long")


def trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    window_micros: int,
    before_values: Mapping[str, Column],
    expired_values: Mapping[str, Column] | None = None,
    bucket_micros: int | None = None,
    carry: Sequence[str] = (),
    previous: Sequence[str] = (),
    opening: Sequence[str] = (),
    again: DataFrame | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Trailing-window sums per key, exact under time ties, with one shuffle of the rows.

    ``time_col`` is an integer time (microseconds); ``id_col`` is unique per row
    and breaks time ties.  For each name ``n`` the result has ``trail_n``:

        sum of ``before_values[n]`` over the key's rows strictly before the row
        in (time, id) order, minus the sum of ``expired_values[n]`` (default: the
        same values) over the key's rows with ``time <= row time - window - 1``.

    With equal values that is the sum over every earlier row at most ``window``
    older, ties included and the row itself excluded.  Returns ``id_col``, the
    columns named in ``carry`` and the ``trail_`` columns.

    The same pass can tell more of the key: with ``previous``, the struct ``prev`` holds
    ``time_col`` and those columns of the key's previous row (NULL on its first); with
    ``opening``, the struct ``opening`` holds those columns of the key's first row.

    Rows are cut into buckets of width ``B``, with ``window = m x B + r``.
    The oldest time a row of bucket b still sees lies in bucket b - m or, unless
    r is 0, b - m - 1, so each row also goes, shifted forward by ``window``, to
    buckets c + m and c + m + 1 as a negative "expiry" row, which counts after all rows
    of its time.  One running sum per (key, bucket) over real and expiry rows, plus a small per-(key, bucket)
    table of earlier-bucket totals, gives the trailing sum; a hot key is spread
    over many buckets and no row is paired with another.

    Expiry rows and totals read the rows again.  Where ``df`` is costly to compute, ``again`` may name a
    table of the same rows for that; it needs neither the ``carry`` columns nor any order.
    ``parts`` tasks share the rows, by default as many as the session sets.
    """
    names = list(dict.fromkeys([*before_values, *(expired_values or {})]))
    # Rows mostly leave the frame with the values they came with, which are then kept and summed once.
    gone = "b" if expired_values is None else "e"
    keys = list(keys)
    w = int(window_micros)
    bucket = int(bucket_micros or max(1, w // 64))
    m, r = divmod(w, bucket)
    targets = [m, m + 1] if r else [m]

    def val(mapping: Mapping[str, Column], n: str) -> Column:
        v = mapping.get(n)
        return v if v is not None else F.lit(0)

    def timed(rows: DataFrame, *columns: Column) -> DataFrame:
        return rows.select(*keys, F.col(time_col).alias("_t"), F.col(id_col).alias("_id"),
                           _bucket(F.col(time_col), bucket).alias("_bk"), *columns,
                           *([F.struct(time_col, *previous).alias("_row")] if previous else []))

    real = timed(df, F.lit(0).alias("_kind"), *[val(before_values, n).alias(f"_v_{n}") for n in names],
                 *[F.col(c).alias(f"_c_{c}") for c in carry])
    base = timed(df if again is None else again, *[val(before_values, n).alias(f"_b_{n}") for n in names],
                 *([] if expired_values is None else [val(expired_values, n).alias(f"_e_{n}") for n in names]),
                 *([F.struct(*opening).alias("_open")] if opening else []))
    expiry = base.select(*keys, F.explode(F.array(*[F.col("_bk") + F.lit(d) for d in targets])).alias("_bk"),
                         (F.col("_t") + F.lit(w)).alias("_t"), F.lit(1).alias("_kind"),
                         *[(-F.col(f"_{gone}_{n}")).alias(f"_v_{n}") for n in names])
    u = dealt(real.unionByName(expiry, allowMissingColumns=True), parts, *keys, "_bk")
    earlier = (Window.partitionBy(*keys, "_bk").orderBy("_t", "_kind", "_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    u = u.select(*keys, "_bk", "_id", "_kind", *[f"_c_{c}" for c in carry],
                 *([F.last("_row", ignorenulls=True).over(earlier).alias("_within")] if previous else []),
                 *[F.coalesce(F.sum(f"_v_{n}").over(earlier), F.lit(0)).alias(f"_run_{n}") for n in names])
    u = u.filter(F.col("_kind") == 0)

    # Earlier buckets: sum(before) over buckets < b minus sum(expired) over buckets that lie before
    # all those whose rows were shifted into b, from one row per (key, bucket): at most the number of rows, usually far fewer.
    totals = base.groupBy(*keys, "_bk").agg(*[F.sum(f"_b_{n}").alias(f"_tb_{n}") for n in names],
                                            *([] if expired_values is None else
                                              [F.sum(f"_e_{n}").alias(f"_te_{n}") for n in names]),
                                            *([F.max_by("_row", F.struct("_t", "_id")).alias("_row")] if previous else []),
                                            *([F.min_by("_open", F.struct("_t", "_id")).alias("_open")] if opening else []))
    w_before = Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    w_recent = Window.partitionBy(*keys).orderBy("_bk").rangeBetween(-max(targets), -1)

    def offset(n: str) -> Column:
        recent = F.coalesce(F.sum(f"_t{gone}_{n}").over(w_recent), F.lit(0))
        if expired_values is None:
            return recent
        return F.coalesce(F.sum(F.col(f"_tb_{n}") - F.col(f"_te_{n}")).over(w_before), F.lit(0)) + recent

    offsets = totals.select(
        *keys, "_bk", *[offset(n).alias(f"_off_{n}") for n in names],
        *([F.last("_row").over(w_before).alias("_earlier")] if previous else []),
        *([F.first("_open").over(Window.partitionBy(*keys).orderBy("_bk")).alias("opening")] if opening else []))
    out = u.join(offsets, [*keys, "_bk"], "inner")
    return out.select(F.col("_id").alias(id_col), *[F.col(f"_c_{c}").alias(c) for c in carry],
                      *([F.coalesce("_within", "_earlier").alias("prev")] if previous else []),
                      *(["opening"] if opening else []),
                      *[(F.col(f"_off_{n}") + F.col(f"_run_{n}")).alias(f"trail_{n}") for n in names])


def recent_sums(df: DataFrame, keys: Sequence[str], time_col: str, id_col: str, window_micros: int,
                enter: Mapping[str, Column], leave: Mapping[str, Column] | None = None, carry: Sequence[str] = (),
                within: Sequence[str] = (), bucket_micros: int | None = None, parts: int | None = None) -> DataFrame:
    """Trailing sums as in :func:`trailing_sums`, for a short window, in one shuffle and without a join.

    Each row adds ``enter`` when it comes into the frame and takes away ``leave`` (default: the
    same) when it drops out.  A bucket also gets the rows of the window before it.  With ``within``, both may
    read ``prev_time`` and ``next_time``: when the previous and the next row came that have the same keys and
    the same ``within`` columns.  They are NULL where the bucket does not see that row, which then is in no frame
    together with this one.  ``parts`` tasks share the rows, by default as many as the session sets.
    Returns ``id_col``, ``carry`` and ``trail_`` columns.
    """
    w = int(window_micros)
    bucket = int(bucket_micros or 8 * (w + 1))
    t = F.col(time_col)
    reached = F.sequence(_bucket(t, bucket), _bucket(t + w, bucket))
    # Rows are dealt out once, before they are doubled; all windows below are within these parts.
    rows = df.withColumn("_bk", F.explode(reached)).repartition(*([parts] if parts else []), *keys, "_bk")
    if within:
        alike = Window.partitionBy(*keys, *within, "_bk").orderBy(time_col, id_col)
        rows = rows.withColumns({"prev_time": F.lag(time_col).over(alike), "next_time": F.lead(time_col).over(alike)})
    steps = rows.withColumn("_enters", F.explode(F.array(F.lit(True), F.lit(False))))
    own = F.col("_enters") & (F.col("_bk") == _bucket(t, bucket))
    steps = steps.select(
        *keys, "_bk", F.col(id_col).alias("_id"), "_enters", own.alias("_own"),
        F.when(F.col("_enters"), t).otherwise(t + (w + 1)).alias("_t"),
        *[F.when(own, F.col(c)).alias(f"_c_{c}") for c in carry],
        *[F.when(F.col("_enters"), value).otherwise(-(leave or enter)[n]).alias(f"_v_{n}") for n, value in enter.items()])
    earlier = (Window.partitionBy(*keys, "_bk").orderBy("_t", "_enters", "_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    sums = steps.select("_id", "_own", *[f"_c_{c}" for c in carry],
                        *[F.coalesce(F.sum(f"_v_{n}").over(earlier), F.lit(0)).alias(f"trail_{n}") for n in enter])
    return sums.where("_own").select(F.col("_id").alias(id_col), *[F.col(f"_c_{c}").alias(c) for c in carry],
                                     *[f"trail_{n}" for n in enter])


def neighbours(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    columns: Sequence[str],
    previous: bool = True,
    following: bool = False,
    bucket_micros: int = DEFAULT_BUCKET_MICROS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The previous and/or next row of the same key in ``(time, id)`` order.

    Returns ``id_col``, the columns named in ``carry``, and ``prev`` and/or ``next`` struct columns holding
    ``time_col`` and ``columns`` of that row, NULL at the ends of the key.
    Rows are windowed within ``(key, time bucket)``; the first (last) row of a
    bucket takes the last (first) row of the previous (next) non-empty bucket.
    """
    keys = list(keys)
    payload = [time_col, *[c for c in columns if c != time_col]]
    d = df.select(*dict.fromkeys([*keys, time_col, id_col, *columns, *carry])).withColumn(
        "_bk", _bucket(F.col(time_col), bucket_micros))
    row = F.struct(*[F.col(c) for c in payload])
    ordering = F.struct(F.col(time_col).alias("_t"), F.col(id_col).alias("_i"), row.alias("_r"))
    w = Window.partitionBy(*keys, "_bk").orderBy(time_col, id_col)
    out_cols = []
    if previous:
        d = d.withColumn("_lag", F.lag(row).over(w))
    if following:
        d = d.withColumn("_lead", F.lead(row).over(w))
    edges = d.groupBy(*keys, "_bk").agg(F.min(ordering).alias("_first"), F.max(ordering).alias("_last"))
    w_b = Window.partitionBy(*keys).orderBy("_bk")
    edge_cols = []
    if previous:
        edge_cols.append(F.lag(F.col("_last._r")).over(w_b).alias("_prev_bucket"))
    if following:
        edge_cols.append(F.lead(F.col("_first._r")).over(w_b).alias("_next_bucket"))
    edges = edges.select(*keys, "_bk", *edge_cols)
    d = d.join(edges, [*keys, "_bk"], "inner")
    if previous:
        out_cols.append(F.coalesce(F.col("_lag"), F.col("_prev_bucket")).alias("prev"))
    if following:
        out_cols.append(F.coalesce(F.col("_lead"), F.col("_next_bucket")).alias("next"))
    return d.select(id_col, *carry, *out_cols)


def overtaken(df: DataFrame, keys: Sequence[str], time_col: str, arrival_col: str, flag_name: str,
              bucket_micros: int = DEFAULT_BUCKET_MICROS) -> DataFrame:
    """``df`` with ``flag_name``: whether a row of the same key with a later time has a smaller ``arrival_col``.

    The smallest arrival among later times is taken within ``(key, time
    bucket)`` and from one row per later bucket.
    """
    keys = list(keys)
    d = df.withColumn("_bk", _bucket(F.col(time_col), bucket_micros))
    later_buckets = Window.partitionBy(*keys).orderBy(F.desc("_bk")).rowsBetween(Window.unboundedPreceding, -1)
    edges = d.groupBy(*keys, "_bk").agg(F.min(arrival_col).alias("_first")).select(
        *keys, "_bk", F.min("_first").over(later_buckets).alias("_later"))
    later_rows = (Window.partitionBy(*keys, "_bk").orderBy(F.desc(time_col))
                  .rangeBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("_within", F.min(arrival_col).over(later_rows)).join(edges, [*keys, "_bk"])
    ahead = F.least("_within", "_later") < F.col(arrival_col)
    return d.withColumn(flag_name, F.coalesce(ahead, F.lit(False))).drop("_bk", "_within", "_later")


def first_occurrence(df: DataFrame, keys: Sequence[str], time_col: str, id_col: str,
                     flag_name: str) -> DataFrame:
    """``id_col`` plus ``flag_name`` = 1 on the first row of each key group, else absent.

    The first row is found by a partial aggregation (min over ``(time, id)``), so
    a hot key group is combined map-side instead of landing in one task.  Keys
    may be NULL; NULL forms its own group.
    """
    firsts = df.groupBy(*keys).agg(F.min(F.struct(F.col(time_col).alias("t"), F.col(id_col).alias("i"))).alias("_m"))
    return firsts.select(F.col("_m.i").alias(id_col), F.lit(1).alias(flag_name))
