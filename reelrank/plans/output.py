"""Where jobs write the tables they produce.

Outputs go under the session's checkpoint folder (``spark.checkpoint.dir``),
which on a cluster is shared storage every executor reaches; each run takes a
new sub-folder, so no earlier output is touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import checkpoint_dir


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for table ``name`` under the session's shared folder."""
    return f"{checkpoint_dir(spark)}/reelrank-out/{name}-{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (to ``path`` or a fresh folder) and return it read back."""
    spark = df.sparkSession
    target = path or new_output_path(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
