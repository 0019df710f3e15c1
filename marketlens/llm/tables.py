"""Intermediate tables in the shared folder of a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written once as compressed Parquet and read back.

    Later steps start from the files, so a lost executor costs no earlier step.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
