"""Stored tables: Parquet folders registered in the session catalog, one namespace per layer.

A table is always replaced as a whole. Every version is written to a folder of
its own, and the catalog points to it only once it is complete. Whoever still
reads the version before goes on undisturbed, and a stopped run leaves the
table as it was. Folders that no table points to any more may be removed once
their readers are done.
"""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from claimwise.session import shared_dir, warehouse_dir

#: Keys and ids fill most of a stored claim table; this codec packs them a third smaller than Spark's default.
COMPRESSION = "zstd"


def table_path(spark: SparkSession, namespace: str, name: str, root: str | None = None) -> str:
    return f"{(root or warehouse_dir(spark)).rstrip('/')}/{namespace}/{name}"


def replace_table(df: DataFrame, namespace: str, name: str, root: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of table ``namespace.name`` and read it back."""
    spark = df.sparkSession
    path = f"{table_path(spark, namespace, name, root)}/version-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=COMPRESSION)
    stored = spark.read.parquet(path)
    table = f"`{namespace}`.`{name}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    if spark.catalog.tableExists(table) and spark.table(table).schema == stored.schema:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=path, source="parquet")
    return stored


def publish_view(df: DataFrame, namespace: str, name: str, root: str | None = None,
                 stored_at: str | None = None, origin: str = "") -> DataFrame:
    """Make ``df`` readable as the permanent view ``namespace.name``.

    The view selects the columns of ``df`` from the Parquet folder
    ``stored_at``, which holds the same rows; without one, ``df`` is stored first.
    ``origin`` notes what the rows were made from (see ``is_published``).
    """
    spark = df.sparkSession
    if stored_at is None:
        stored_at = f"{table_path(spark, namespace, name, root)}/version-{uuid.uuid4().hex}"
        df.write.parquet(stored_at, compression=COMPRESSION)
    columns = ", ".join(f"`{c}`" for c in df.columns)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` TBLPROPERTIES ('origin' = '{origin}') "
              f"AS SELECT {columns} FROM parquet.`{stored_at}`")
    return spark.table(f"`{namespace}`.`{name}`")


def is_published(spark: SparkSession, namespace: str, name: str, origin: str) -> bool:
    """Whether the view ``namespace.name`` exists and was made from ``origin``."""
    view = f"`{namespace}`.`{name}`"
    if not (spark.catalog.databaseExists(namespace) and spark.catalog.tableExists(view)):
        return False
    properties = {row.key: row.value for row in spark.sql(f"SHOW TBLPROPERTIES {view}").collect()}
    return properties.get("origin") == origin


_temporary: list[str] = []


def temporary_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared folder, for files that only this run needs."""
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
    _temporary.append(path)
    return path


@atexit.register
def remove_temporary_folders() -> None:
    """Delete what this run wrote to its temporary folders; results that still read them end here.

    This happens when Python ends. Call it before stopping the session by hand,
    since the files are out of reach afterwards.
    """
    spark = SparkSession.getActiveSession()
    if spark is None:
        return
    while _temporary:
        _delete(spark, _temporary.pop())


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete one folder of ``temporary_folder`` as soon as nothing reads it any more."""
    _temporary.remove(path)
    _delete(spark, path)


def _delete(spark: SparkSession, path: str) -> None:
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def stored_copy(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a temporary folder, for results that read it several times."""
    path = temporary_folder(df.sparkSession, label)
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.parquet(path)


def current_path(spark: SparkSession, namespace: str, name: str) -> str:
    """Folder of the version that table ``namespace.name`` points to."""
    described = spark.sql(f"DESCRIBE FORMATTED `{namespace}`.`{name}`")
    return described.where("col_name = 'Location'").first()["data_type"]
