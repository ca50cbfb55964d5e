"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventwide.session import work_folder


def written(table: DataFrame) -> DataFrame:
    """The table as written to the shared folder and read again, so that nothing before it runs twice or is lost."""
    path = work_folder(table.sparkSession, "table")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
