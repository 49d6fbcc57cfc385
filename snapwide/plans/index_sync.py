"""A stored search index of the positions, kept up to date by differences.

A document's id is made of two digests and a number for repeats: one digest of
what names its account (client, account, branch number, opening time and main
advisor), one of its security. It depends on neither the order of rows nor the
time of a run, so a full load and any chain of differences give the same ids.
Names, contacts, status and team strings belong to the document but not to its id.

Documents are stored and compared by client. All that repeats within an account,
the first digest included, then takes next to no room on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapwide.operators.schema import BASE_SCHEMA, TEAM_COLUMNS, TEAM_SCHEMA
from snapwide.operators.skew import PLACE, deal_by_key
from snapwide.plans.positions import (COPY_NO, DEFAULT_SETTINGS, IDENTITY, PROFILE_COLUMNS, BuildSettings, hot_table,
                                      numbered_positions)
from snapwide.sources.storage import (BUCKET, bucket_of, current_buckets, new_version_path, read_bucketed,
                                      write_bucketed)
from snapwide.sources.tables import SourceTables

DOCUMENT_SCHEMA = T.StructType([T.StructField("doc_id", T.StringType()), *BASE_SCHEMA.fields,
                                *[TEAM_SCHEMA[c] for c in TEAM_COLUMNS]])
#: ``content`` is a fingerprint of all columns that the id does not cover.
INDEX_SCHEMA = T.StructType([*DOCUMENT_SCHEMA.fields, T.StructField("content", T.StringType())])
ROWS_PER_BUCKET = 1_000_000


def _digest(columns: list[str], size: int) -> Column:
    """``size`` bytes of a digest, in base 64."""
    found = F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)
    return F.base64(F.unhex(F.substring(found, 1, 2 * size)))


def position_documents(src: SourceTables, settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Today's documents, as they are stored in the index. Fails as the
    position build does."""
    account = [c for c in IDENTITY if c in PROFILE_COLUMNS]
    details = [c for c in PROFILE_COLUMNS + TEAM_COLUMNS if c not in account]
    rows = numbered_positions(src, settings,
                              {"_account_id": _digest(account, 18), "content": _digest(details, 18)},
                              {"_security_id": _digest([c for c in IDENTITY if c not in account], 12)})
    return rows.withColumn("doc_id", F.concat("_account_id", "_security_id", F.col(COPY_NO).cast("string"))).select(*INDEX_SCHEMA.names)


def document_changes(documents: DataFrame, stored: DataFrame, settings: BuildSettings = DEFAULT_SETTINGS) -> DataFrame:
    """What turns the ``stored`` index into ``documents``: ``change`` ('insert',
    'update' or 'delete') and the document, of which a deleted one has only
    ``client_id`` and ``doc_id``. Of the stored side three narrow columns are read;
    unchanged documents are left out."""
    before = stored.select("client_id", "doc_id", "content", F.lit(False).alias("_now"))
    both = documents.withColumn("_now", F.lit(True)).unionByName(before, allowMissingColumns=True)
    # A document and its stored state are neighbours here, the stored one first.
    match = Window.partitionBy(PLACE, "doc_id").orderBy("_now")
    old = F.lag("content").over(match)
    change = (F.when(~F.col("_now"), F.when(F.lead("_now").over(match).isNull(), "delete"))
              .when(old.isNull(), "insert").when(old != F.col("content"), "update"))
    return (deal_by_key(both, "client_id", hot_table(both, "client_id", settings), ["doc_id"])
            .withColumn("change", change).where("change is not null").select("change", *INDEX_SCHEMA.names))


def sync_index(spark: SparkSession, src: SourceTables, root: str, settings: BuildSettings = DEFAULT_SETTINGS) -> str:
    """Bring the index at ``root`` up to date with the source tables, by a full
    load if there is none yet.

    The differences are written first (under ``root/changes``), then applied to
    the buckets that they touch, which are published in one step. A failed run
    leaves the index as it was, and the next one needs no cleanup. Returns the
    folder of the differences, or of the full load."""
    documents = position_documents(src, settings)
    buckets = len(current_buckets(spark, root))
    if not buckets:
        buckets = 1 + documents.select("client_id").count() // ROWS_PER_BUCKET
        return write_bucketed(documents, root, "client_id", buckets)
    path = new_version_path(f"{root.rstrip('/')}/changes")
    document_changes(documents, read_bucketed(spark, root, INDEX_SCHEMA), settings).write.parquet(path)
    changes = spark.read.parquet(path)
    touched = [r[0] for r in changes.select(bucket_of("client_id", buckets).alias(BUCKET)).distinct().collect()]
    if touched:
        stored = read_bucketed(spark, root, INDEX_SCHEMA, only=touched)
        both = stored.withColumn("change", F.lit(None).cast("string")).unionByName(changes)
        hot = hot_table(both, "client_id", settings)
        newest = F.row_number().over(Window.partitionBy(PLACE, "doc_id").orderBy(F.col("change").desc_nulls_last()))
        merged = (deal_by_key(both, "client_id", hot, ["doc_id"]).withColumn("_newest", newest)
                  .where("_newest = 1 and coalesce(change, '') <> 'delete'").select(*INDEX_SCHEMA.names))
        write_bucketed(merged, root, "client_id", buckets, replace=touched, hot=hot)
    return path


def indexed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents of the index at ``root``."""
    return read_bucketed(spark, root, INDEX_SCHEMA).select(*DOCUMENT_SCHEMA.names)
