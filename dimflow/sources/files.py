"""CSV and Parquet readers and writers.

CSV extracts are read with their header and every value as text: postal
codes such as ``00000`` must not become numbers. With ``enforceSchema``
off, a file whose header names the columns in another order fails the read
instead of being loaded by position.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from dimflow.spec import FEED_COLUMNS

FEED_SCHEMA = StructType([StructField(c, StringType(), True) for c in FEED_COLUMNS])


def read_csv_raw(spark: SparkSession, path: str,
                 schema: StructType = FEED_SCHEMA) -> DataFrame:
    """Every CSV file under ``path``; all values stay text, empty fields are NULL."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A small CSV file with inferred column types (used for lookups only)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_if_exists(spark: SparkSession, path: str,
                   schema: StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or ``None`` only when nothing exists there.

    Any other failure (a corrupt file, a permission error) propagates, so a
    damaged table is never mistaken for a missing one.
    """
    if not path_exists(spark, path):
        return None
    return read_table(spark, path, schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path`` on its file system."""
    try:
        spark.read.format("binaryFile").option("pathGlobFilter", "_no_such_file_").load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def scratch_root(spark: SparkSession) -> str:
    """A fresh folder for tables a job writes, under the session's checkpoint folder.

    The checkpoint folder is the shared location the cluster names in
    ``spark.checkpoint.dir``; in a local session without one, a new local
    folder is made and set.
    """
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/dimflow-work/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a fresh scratch table and read back.

    For rows that several jobs read: they are computed once, nothing stays
    cached, and Spark knows their measured size when it plans a join.
    """
    path = f"{scratch_root(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    import tempfile
    local = tempfile.mkdtemp(prefix="dimflow-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local
