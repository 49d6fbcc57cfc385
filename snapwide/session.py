"""Session settings and the shared folders a job writes to.

Jobs never pick a machine-local folder themselves: staging data goes under
the folder the cluster names in ``spark.checkpoint.dir`` and stored tables
under ``spark.sql.warehouse.dir``. Both are read from the running session.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins from
# runtime sizes (sort-merge to broadcast, partition coalescing, skew splits);
# the session time zone is pinned because every timestamp is zone-less.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "snapwide",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared staging folder named by ``spark.checkpoint.dir``.

    Staging tables written there cut the lineage of a plan, like
    ``DataFrame.checkpoint()``, but as columnar Parquet. Folders are named
    ``snapwide-<label>-<id>`` and can be removed once the jobs reading them
    are done.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage")
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """The folder stored tables go to, ``spark.sql.warehouse.dir``."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_stage_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique staging path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/snapwide-{label}-{uuid.uuid4().hex}"


def source_tag(path: str) -> str:
    """Short stable tag of an input folder, used to keep outputs of
    different inputs apart."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def default_table_path(spark: SparkSession, name: str, source_folder: str) -> str:
    """Where a job stores its table ``name`` built from ``source_folder``."""
    return f"{warehouse_root(spark)}/snapwide/{name}/{source_tag(source_folder)}"
