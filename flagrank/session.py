"""Working folders for jobs that write intermediate or output tables.

Jobs that must write (round trips, saved models, streaming checkpoints) write
below the folder the session names: its checkpoint folder
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``) if there is
one, else its warehouse folder. On a cluster both name storage that every
executor sees.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for this session's written intermediates."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the work root.

    Each call returns a distinct path; nothing is created until a writer uses
    it, and nothing is ever removed, so lazily read results stay readable.
    """
    safe = "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in label)
    return f"{work_root(spark)}/flagrank/{safe}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new work folder and read back.

    This cuts the lineage (a lost executor costs a reread, not a recompute),
    lets several readers share one computation, and gives the planner the real
    size of the table.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def require_free(spark: SparkSession, *paths: str) -> None:
    """Fail before any work if something is stored at one of ``paths``."""
    for path in paths:
        try:
            spark.read.format("binaryFile").load(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            raise FileExistsError(f"{path} exists; name a new place or remove it first")
