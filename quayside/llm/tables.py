"""Reading the document tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.session import fresh_work_dir
from quayside.sources.tables import table_path


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` below ``root``, with whatever columns its files have."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet below ``spark.checkpoint.dir`` and read back.

    Cuts the lineage: steps that use the result several times compute it once,
    and a lost executor costs a reread, not a recomputation. The shared folder
    is cleared by whoever owns ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
