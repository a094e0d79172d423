"""Reading the stored tables and deriving the clean access log.

All reads use a declared schema.  The clean log is the unit every behaviour job
works on: one row per ``session_id``, keyed and placed in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailwatch import schemas

KEY_COLUMNS = ("entity_id", "timestamp", "source_ip")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table under its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def normalized_result(col: Column | str = "auth_result") -> Column:
    """``auth_result`` lower-cased, without the white space around it."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col, F.lit(" \t\n\v\f\r")))


def is_failure(col: Column | str = "auth_result") -> Column:
    """True when the result is a failure; a NULL result is not a failure."""
    return F.coalesce(normalized_result(col) == F.lit("failure"), F.lit(False))


def has_keys() -> Column:
    return F.col("entity_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("source_ip").isNotNull()


def clean_log(raw: DataFrame) -> DataFrame:
    """One row per session among rows with entity, time and source IP.

    Repeated rows of a session are identical copies, so any one is kept.
    ``auth_result`` is trimmed and lower-cased; every other column is unchanged.
    """
    return (
        raw.filter(has_keys())
        .dropDuplicates(["session_id"])
        .withColumn("auth_result", normalized_result("auth_result"))
    )


def sorted_clean_log(raw: DataFrame, parts: int | None = None) -> DataFrame:
    """:func:`clean_log` in ranges of entity and time, each of them sorted.

    Copies of a session are identical, so they fall in one range and are dropped there: rows are moved and sorted once.
    ``parts`` is the number of ranges, by default the session's.
    """
    order = ["entity_id", "timestamp", "session_id"]
    log = raw.filter(has_keys()).repartitionByRange(*([parts] if parts else []), *order).dropDuplicates(order)
    return log.withColumn("auth_result", normalized_result("auth_result")).sortWithinPartitions(*order)


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows that cannot be keyed or placed in time, with the reason."""
    reason = (
        F.when(F.col("entity_id").isNull(), F.lit("missing entity_id"))
        .when(F.col("timestamp").isNull(), F.lit("missing timestamp"))
        .otherwise(F.lit("missing source_ip"))
    )
    return raw.filter(~has_keys()).withColumn("quarantine_reason", reason)


def read_clean_log(spark: SparkSession, base_dir: str, where: Column | None = None,
                   sessions: DataFrame | None = None, stored: bool = True) -> DataFrame:
    """The clean log, optionally restricted to rows matching ``where`` or sessions in ``sessions``.

    By default the deduplicated log is kept as a stored table per version of the
    input (see :func:`stored_clean_log`), so the session dedup shuffle runs once
    per input rather than once per job, and restrictions reach its Parquet scan.
    With ``stored=False`` the raw rows are restricted first and then deduplicated;
    copies of a session are identical, so both give the same rows.
    """
    if stored:
        log = stored_clean_log(spark, base_dir)
        if where is not None:
            log = log.filter(where)
    else:
        log = read_table(spark, base_dir, "access_events")
        if where is not None:
            log = log.filter(where)
    if sessions is not None:
        log = log.join(sessions.select("session_id").distinct(), "session_id", "left_semi")
    return log if stored else clean_log(log)


def source_fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the files under ``path``: names, sizes and modification times."""
    import hashlib

    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(p, True)
    entries = []
    while it.hasNext():
        st = it.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()


def stored_clean_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean log of ``base_dir``, written once per version of its access log and then reused.

    Each build is a new snapshot tagged with a fingerprint of the input files;
    a snapshot is reused only while the fingerprint matches.  Rows are stored by entity and time, in ranges
    of even size, so that looking up an entity skips nearly all files and a busy entity fills several.
    """
    from trailwatch.session import parts_for, work_root
    from trailwatch.sources import snapshots as snap

    root = f"{work_root(spark, base_dir)}/clean_log"
    tag = source_fingerprint(spark, table_path(base_dir, "access_events"))
    for path in reversed(snap.snapshots(spark, root)):
        if path.endswith(f"-{tag[:16]}"):
            return spark.read.schema(schemas.ACCESS_LOG).parquet(path)
    path = f"{snap.new_snapshot_path(root)}-{tag[:16]}"
    raw = read_table(spark, base_dir, "access_events")
    log = sorted_clean_log(raw, parts_for(spark, raw.count()))
    log.write.mode("errorifexists").parquet(path)
    return spark.read.schema(schemas.ACCESS_LOG).parquet(path)


def unique_labels(labels: DataFrame) -> DataFrame:
    """One label row per session; repeated label rows are identical copies."""
    return labels.dropDuplicates(["session_id"])


def read_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return unique_labels(read_table(spark, base_dir, "session_labels"))


# ---------------------------------------------------------------------------
# Raw hand-off files

#: Stands for quoted empty text while a file is read, to tell it from a missing value.
_EMPTY = "\ue000empty\ue000"
#: Text keeps its quotes, line breaks and outer blanks.  Line breaks mean that one task reads a whole file, so write many.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}
CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_csv(rows: DataFrame, path: str) -> None:
    """CSV with a header; missing values are empty and empty text is quoted.  Timestamps have six fractional digits."""
    rows.write.options(**CSV_OPTIONS, timestampNTZFormat=CSV_TIMESTAMP).csv(path)


def _read_csv(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """All columns as text."""
    raw = spark.read.schema(T.StructType([T.StructField(f.name, T.StringType()) for f in columns])).options(
        **CSV_OPTIONS, multiLine=True, emptyValue=_EMPTY, mode="FAILFAST").csv(path)
    return raw.select(*[F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c) for c in raw.columns])


def read_access_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """The 19-column log from CSV with a header, under the declared schema.

    Timestamps with and without fractional seconds both parse, to the microsecond.
    """
    raw = _read_csv(spark, path, schemas.ACCESS_LOG)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name != "timestamp"
                        else F.to_timestamp_ntz(F.col("timestamp")).alias("timestamp")
                        for f in schemas.ACCESS_LOG.fields])


def read_labels_csv(spark: SparkSession, path: str) -> DataFrame:
    """The four-column ground-truth file from CSV with a header."""
    return _read_csv(spark, path, schemas.LABELS)


def read_profiles_json(spark: SparkSession, path: str, whole_document: bool = False) -> DataFrame:
    """Entity profiles from JSON objects keyed by entity id.

    Accepts JSON lines of one or more ``{"<entity_id>": {profile}}`` objects, so a
    large keyed document split into lines is read in parallel; with
    ``whole_document`` each file is one (possibly multi-line) keyed document.
    """
    profile = T.StructType(schemas.PROFILE_FIELDS)
    keyed = spark.read.text(path, wholetext=whole_document).select(F.from_json(F.col("value"), T.MapType(T.StringType(), profile)).alias("m"))
    return keyed.select(F.explode("m").alias("entity_id", "p")).select("entity_id", "p.*")
