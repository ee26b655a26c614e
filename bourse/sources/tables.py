"""Reading the landed tables.

Each landed table is one Parquet data set named ``<name>.parquet`` in a
folder.  Reads go through Spark's Parquet source, so column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from bourse.session import work_folder


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stored_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table a store has written so far; no rows before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def written_once(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared work folder and read from there.

    For results of costly steps that several later ones need: none repeats
    the work, not even when executors are lost.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
