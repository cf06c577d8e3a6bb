"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quire.session import fresh_path


def land(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet under the shared folder and read it back.

    Later steps start from the files, so the loss of an executor repeats none of
    the work before them.
    """
    path = fresh_path(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
