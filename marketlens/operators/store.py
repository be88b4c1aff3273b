"""Where the warehouse keeps its tables, and reading and writing them.

Stored tables live under a store folder: ``raw/<table>``, ``raw_rejects/
<table>`` (rows a load set aside, with the reason) and ``clean/<table>``; a
replaced table, and rows added together with other tables, lie in new folders
beside these, so read tables by ``read_table``.
When no store is named, a job takes a new folder under the cluster-shared
folder the session names in ``spark.checkpoint.dir``; nothing is ever written
to a machine-local folder, and no job deletes a folder it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Which folders hold replaced tables and added rows, by rising version.
VERSIONS = "version long, layer string, tbl string, folder string, adds boolean"


def shared_folder(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``."""
    folder = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
    return folder.rstrip("/")


def new_store(spark: SparkSession, job: str) -> str:
    """A fresh store folder for one run of ``job``."""
    return f"{shared_folder(spark)}/marketlens/{job}-{uuid.uuid4().hex[:12]}"


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing is stored yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the file listing now, so a missing path is detected here
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def commit_tables(
    spark: SparkSession,
    store: str,
    replaced: dict[tuple[str, str], DataFrame] | None = None,
    added: dict[tuple[str, str], DataFrame] | None = None,
) -> None:
    """Replace some stored tables, named (layer, table), and add rows to others,
    all at one moment.

    The rows go to new folders. Then one file, which names these folders, is
    added to the store's ``versions``. Until that file is there, readers find
    the earlier rows, so a failed or stopped write changes nothing.
    Earlier folders stay, as readers may still use them.
    """
    folders = []
    for adds, tables in ((False, replaced or {}), (True, added or {})):
        for (layer, table), df in tables.items():
            folder = f"{layer}/{table}-{uuid.uuid4().hex[:12]}"
            df.write.parquet(f"{store.rstrip('/')}/{folder}")
            folders.append((layer, table, folder, adds))
    log = f"{store.rstrip('/')}/versions"
    earlier = read_stored(spark, log, VERSIONS)
    last = earlier.agg(F.max("version")).first()[0] if earlier is not None else None
    rows = [((last or 0) + 1, *f) for f in folders]
    spark.createDataFrame(rows, VERSIONS).coalesce(1).write.mode("append").parquet(log)


def replace_tables(spark: SparkSession, store: str, tables: dict[tuple[str, str], DataFrame]) -> None:
    """Replace the stored tables named (layer, table), all at one moment."""
    commit_tables(spark, store, replaced=tables)


def table_paths(spark: SparkSession, store: str, layer: str, table: str) -> list[str]:
    """The folders that now hold a table's rows: the one that single loads append
    to, which may not exist yet, and those added together with other tables."""
    log = read_stored(spark, f"{store.rstrip('/')}/versions", VERSIONS)
    chosen, since = f"{layer}/{table}", 0
    named = log.where((F.col("layer") == layer) & (F.col("tbl") == table)).collect() if log is not None else []
    for row in sorted(named, key=lambda r: r["version"]):
        if not row["adds"]:
            chosen, since = row["folder"], row["version"]
    return [f"{store.rstrip('/')}/{f}" for f in (chosen, *(r["folder"] for r in named if r["adds"] and r["version"] > since))]


def table_path(spark: SparkSession, store: str, layer: str, table: str) -> str:
    """The folder that single loads of a table append to."""
    return table_paths(spark, store, layer, table)[0]


def find_table(spark: SparkSession, store: str, layer: str, table: str, schema=None) -> DataFrame | None:
    """The stored table, or None when nothing is stored."""
    first, *more = table_paths(spark, store, layer, table)
    found = read_stored(spark, first, schema)
    if not more:
        return found
    paths = more if found is None else [first, *more]
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(*paths)


def read_table(spark: SparkSession, store: str, layer: str, table: str) -> DataFrame:
    """The stored table; fails when nothing is stored."""
    found = find_table(spark, store, layer, table)
    return spark.read.parquet(table_path(spark, store, layer, table)) if found is None else found
