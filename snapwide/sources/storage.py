"""Storing tables: create, copy, cluster by key and versioned snapshots.

Stored tables are immutable Parquet. Jobs never delete or overwrite data in
place: a new result goes to a new version folder and is *published* by
appending one row to the table's version log once the data write has
committed. Readers follow the log to the newest published version, so they
never see a partial or mixed table, a failed or stopped run leaves the
previous version readable, and a rerun needs no cleanup. Old versions stay
until the owner of the storage expires them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapwide.operators.skew import HOT_KEY, HOT_SPLITS, SALT, SkewSettings, hot_keys, salt_rows

VERSION_LOG = "_versions"
_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("run_ts", T.TimestampNTZType(), True),
    T.StructField("committed_at", T.TimestampNTZType(), False),
    T.StructField("batch_epoch", T.LongType(), True),
    T.StructField("clusters", T.IntegerType(), True),
])


def create_table_as(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as a new Parquet table at ``path``; fails if it exists.
    Returns the stored table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def copy_table(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Copy every row and column of the table at ``src`` to a new table."""
    return create_table_as(spark.read.parquet(src), dst)


def drop_staging(spark: SparkSession, name: str) -> None:
    """Forget a staging view or table registered in the catalog, if there is
    one. Files of a table stored at a path of its own stay with their owner."""
    if not spark.catalog.dropTempView(name):
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def cluster_by_key(df: DataFrame, table: str, key: str, buckets: int,
                   path: str) -> DataFrame:
    """Store ``df`` as catalog table ``table`` at ``path``, hash-bucketed and
    sorted by ``key``. Two tables bucketed on the same key into the same
    number of buckets join and group on that key without a shuffle."""
    (df.write.mode("errorifexists").format("parquet").option("path", path)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(table))
    return df.sparkSession.table(table)


def _utc_now() -> dt.datetime:
    """The time in UTC without a zone, the same on every host."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _now() -> dt.datetime:
    return _utc_now().replace(microsecond=0)


def new_version_path(root: str, run_ts: dt.datetime | None = None) -> str:
    """A fresh version folder under ``root``; names sort by creation time."""
    stamp = _now().strftime("%Y%m%dT%H%M%S")
    label = run_ts.strftime("%Y%m%dT%H%M%S") if run_ts else "na"
    return f"{root.rstrip('/')}/v-{stamp}-{label}-{uuid.uuid4().hex[:8]}"


def publish_version(spark: SparkSession, root: str, path: str,
                    run_ts: dt.datetime | None = None,
                    batch_epoch: int | None = None, clusters: int | None = None) -> None:
    """Make the completely written ``path`` the current version of ``root``.
    ``batch_epoch`` records the stream micro-batch that produced it,
    ``clusters`` the layout of a table that :func:`write_laid_out` stored."""
    entry = spark.createDataFrame(
        [(path.rstrip("/").rsplit("/", 1)[-1], path, run_ts, _utc_now(),
          batch_epoch, clusters)],
        _LOG_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/{VERSION_LOG}")


def _version_log(spark: SparkSession, root: str) -> DataFrame | None:
    log_path = f"{root.rstrip('/')}/{VERSION_LOG}"
    try:
        log = spark.read.schema(_LOG_SCHEMA).parquet(log_path)
        log.limit(1).collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return log


def _newest(spark: SparkSession, root: str) -> Row | None:
    log = _version_log(spark, root)
    return None if log is None else log.orderBy(F.col("committed_at").desc(), F.col("version").desc()).first()


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest published version of ``root``, if any."""
    newest = _newest(spark, root)
    return None if newest is None else newest["path"]


def recent_versions(spark: SparkSession, root: str, n: int = 2) -> list[str]:
    """Paths of the ``n`` newest published versions of ``root``, newest
    first (fewer if fewer exist)."""
    log = _version_log(spark, root)
    if log is None:
        return []
    rows = (log.orderBy(F.col("committed_at").desc(), F.col("version").desc())
            .select("path").limit(n).collect())
    return [r.path for r in rows]


def published_epoch(spark: SparkSession, root: str, batch_epoch: int) -> bool:
    """Whether micro-batch ``batch_epoch`` already published a version."""
    log = _version_log(spark, root)
    return log is not None and log.where(F.col("batch_epoch") == batch_epoch).limit(1).count() > 0


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The newest published version of the table at ``root``."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(path)


def write_version(df: DataFrame, root: str, run_ts: dt.datetime | None = None,
                  partition_by: Sequence[str] = (), batch_epoch: int | None = None,
                  path: str | None = None) -> str:
    """Write ``df`` as a new version of ``root`` and publish it. ``path`` names
    the version's folder (from :func:`new_version_path`) if chosen already.

    The data write must complete (its job commit) before the version is
    published; if it fails, nothing is published and the previous version
    stays current. Returns the new version's path."""
    path = path or new_version_path(root, run_ts)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    publish_version(df.sparkSession, root, path, run_ts, batch_epoch)
    return path


def store_result(df: DataFrame, root: str, run_ts: dt.datetime | None = None,
                 partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as a new published version and return it read back."""
    return df.sparkSession.read.parquet(write_version(df, root, run_ts, partition_by))


# ------------------------------------------------------------ key layout
#
# A laid-out table is stored so that later jobs join it on its key without
# moving its rows. Rows of ordinary keys are clustered: one file holds all
# rows of its keys. Keys with too many rows for one task are spread over
# several files and marked by a 1 in the column SPREAD.

SPREAD = "_spread"
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class LaidOut:
    """A stored table's rows by their place in the layout. ``clustered`` joins
    on the key without a shuffle with what has been repartitioned by it into
    ``clusters`` partitions. ``spread`` has the rows of few, heavy keys, in
    tasks of even size. Both have the column SPREAD."""

    clustered: DataFrame
    spread: DataFrame
    clusters: int


def _layout_table(path: str) -> str:
    return "laid_out_" + hashlib.sha1(path.encode()).hexdigest()[:20]


def place_by_key(df: DataFrame, key: str, clusters: int, hot: DataFrame | None) -> DataFrame:
    """Deal rows over tasks as the layout wants them, marked by SPREAD. Keys in
    ``hot`` (from :func:`snapwide.operators.skew.hot_keys`) are spread."""
    if hot is None:
        marked = df.withColumns({SPREAD: F.lit(0), SALT: F.lit(0)})
    else:
        piece = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col(HOT_SPLITS)).cast("int")
        marked = (df.join(F.broadcast(hot), F.col(key) == F.col(HOT_KEY), "left")
                  .withColumns({SPREAD: F.col(HOT_KEY).isNotNull().cast("int"), SALT: F.coalesce(piece, F.lit(0))}))
    return (marked.repartitionById(clusters, F.pmod(F.pmod(F.hash(key), F.lit(clusters)) + F.col(SALT), F.lit(clusters)))
            .select(*df.columns, SPREAD))


def write_laid_out(placed: DataFrame, root: str, key: str, clusters: int,
                   run_ts: dt.datetime | None = None) -> str:
    """Store rows that lie as :func:`place_by_key` or a stored layout put them,
    as a new version of ``root``, and publish it with its layout."""
    spark = placed.sparkSession
    path = new_version_path(root, run_ts)
    # A task has rows for one file or a few. It keeps these open, where it would
    # otherwise sort all its rows by file first.
    before = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, "4")
    try:
        (placed.write.mode("errorifexists").format("parquet").option("path", path)
         .partitionBy(SPREAD).bucketBy(clusters, key).saveAsTable(_layout_table(path)))
    finally:
        spark.conf.set(_OPEN_FILES, before)
    publish_version(spark, root, path, run_ts, clusters=clusters)
    return path


def read_laid_out(spark: SparkSession, root: str, key: str) -> LaidOut | None:
    """The newest version of ``root`` by its layout, or None if it has none. The
    layout is known from the version log; a session whose catalog does not have
    the table yet is told of it."""
    newest = _newest(spark, root)
    if newest is None or newest.clusters is None:
        return None
    rows, table = spark.read.parquet(newest.path), _layout_table(newest.path)
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({SPREAD}) "
                  f"CLUSTERED BY (`{key}`) INTO {newest.clusters} BUCKETS LOCATION '{newest.path}'")
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    return LaidOut(spark.table(table).where(F.col(SPREAD) == 0), rows.where(F.col(SPREAD) == 1), newest.clusters)


# ------------------------------------------------------- bucketed versions
#
# A bucketed versioned table splits rows by a hash of a key into buckets and
# versions each bucket on its own. An update that touches few keys rewrites
# only their buckets; one append to the bucket log publishes all buckets of an
# update together. The log also keeps the number of buckets and their rows. A
# table that has outgrown its buckets is written anew with more of them.

BUCKET = "_bucket"
BUCKET_LOG = "_bucket_versions"
_BUCKET_LOG_SCHEMA = T.StructType([
    T.StructField("bucket", T.IntegerType(), False),
    T.StructField("path", T.StringType(), True),
    T.StructField("committed_at", T.TimestampNTZType(), False),
    T.StructField("batch_epoch", T.LongType(), True),
    T.StructField("version", T.StringType(), False),
    T.StructField("buckets", T.IntegerType(), False),
    T.StructField("rows", T.LongType(), False),
])
#: Rows of a bucket above which a table gets more buckets: a few GB of wide rows.
BUCKET_ROWS = 5_000_000


def bucket_of(key: str, buckets: int):
    """Bucket number of a row: a hash of ``key`` modulo ``buckets``."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _bucket_log(spark: SparkSession, root: str) -> DataFrame | None:
    path = f"{root.rstrip('/')}/{BUCKET_LOG}"
    try:
        log = spark.read.schema(_BUCKET_LOG_SCHEMA).parquet(path)
        log.limit(1).collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return log


def _current_entries(spark: SparkSession, root: str, only: list[int] | None = None) -> list[Row]:
    """The newest log entry of every bucket, or of some. Entries made when the
    table had fewer buckets are void. The log holds one row per bucket per
    update, so this reads a small table."""
    log = _bucket_log(spark, root)
    if log is None:
        return []
    if only is not None:
        log = log.where(F.col("bucket").isin(only))
    entries = log.groupBy("buckets", "bucket").agg(
        F.max_by(F.struct("path", "rows"), F.struct("committed_at", "version")).alias("entry")).collect()
    count = max((e.buckets for e in entries), default=0)
    return [e for e in entries if e.buckets == count]


def current_buckets(spark: SparkSession, root: str,
                    only: list[int] | None = None) -> dict[int, str | None]:
    """Current path of every bucket (``None`` for an empty bucket)."""
    return {e.bucket: e.entry.path for e in _current_entries(spark, root, only)}


def buckets_needed(spark: SparkSession, root: str, first: int, bucket_rows: int = BUCKET_ROWS) -> tuple[int, int]:
    """How many buckets the table at ``root`` has, and how many it should have:
    ``first`` for a new table, and twice as many whenever they hold more than
    ``bucket_rows`` rows on average."""
    entries = _current_entries(spark, root)
    rows, count = sum(e.entry.rows for e in entries), len(entries) or first
    while rows > count * bucket_rows:
        count *= 2
    return len(entries), count


def read_bucketed(spark: SparkSession, root: str, schema: T.StructType,
                  only: list[int] | None = None) -> DataFrame:
    """The current rows of a bucketed versioned table (or of some buckets)."""
    paths = [p for p in current_buckets(spark, root, only).values() if p]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def bucket_epoch_published(spark: SparkSession, root: str, batch_epoch: int) -> bool:
    """Whether micro-batch ``batch_epoch`` already published its buckets."""
    log = _bucket_log(spark, root)
    return log is not None and log.where(F.col("batch_epoch") == batch_epoch).limit(1).count() > 0


def write_bucketed(df: DataFrame, root: str, key: str, buckets: int,
                   replace: list[int] | None = None, batch_epoch: int | None = None,
                   hot: DataFrame | None = None) -> str:
    """Write ``df`` as the new content of the buckets in ``replace`` (all
    buckets when ``None``, as a change of their number needs) and publish them in one step. ``df`` must hold
    every row those buckets should keep; a listed bucket without rows
    becomes empty. ``hot`` has the keys with many rows (counted in ``df`` when
    not given). Returns the version folder."""
    spark = df.sparkSession
    path = new_version_path(root)
    targets = list(range(buckets)) if replace is None else sorted(set(replace))
    # Each bucket has tasks of its own, over which its keys are dealt whole, and
    # a key with many rows goes to several. So a task writes few files and holds
    # a bounded share of the rows, and neighbouring rows of a key stay together.
    share = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // max(1, len(targets)))
    tasks = share * max(1, len(targets))
    hot = hot_keys(df, key, SkewSettings()) if hot is None else hot
    task = F.col(BUCKET) * share + F.pmod(F.hash(key), F.lit(share)) + F.col(SALT)
    staged = (salt_rows(df, key, hot).withColumn(BUCKET, bucket_of(key, buckets))
              .repartitionById(tasks, F.pmod(task, F.lit(tasks)).cast("int")).drop(SALT))
    staged.write.mode("errorifexists").partitionBy(BUCKET).parquet(path)
    written = {r[0]: r[1] for r in spark.read.schema(f"{BUCKET} int").parquet(path)
               .groupBy(BUCKET).count().collect()}
    now = _utc_now()
    version = path.rsplit("/", 1)[-1]
    entries = [(b, f"{path}/{BUCKET}={b}" if b in written else None, now, batch_epoch, version, buckets,
                written.get(b, 0)) for b in targets]
    (spark.createDataFrame(entries, _BUCKET_LOG_SCHEMA).coalesce(1).write.mode("append")
     .parquet(f"{root.rstrip('/')}/{BUCKET_LOG}"))
    return path
