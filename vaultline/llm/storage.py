"""Intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vaultline.session import checkpoint_dir, fresh_folder


def stored(df: DataFrame, *folders: str) -> DataFrame:
    """``df`` written once as Parquet under the session's checkpoint folder and read back.

    Cuts the lineage and survives lost executors; later reads prune columns,
    and rows by the columns that ``folders`` names.
    """
    path = fresh_folder(checkpoint_dir(df.sparkSession), "stored")
    df.write.partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
