"""Splitting delimited files into records in parallel, even where quoted values hold newlines.

A reader that starts in the middle of a file cannot tell whether it is inside a value.  The turns before it can: lines with an odd
number of quotation marks, which open or close a value of several lines.  After an odd number of turns a value is open.  So each
split counts its turns, a running sum over the splits of a file says how each begins, and only records of several lines are put
together from their parts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventwide.operators.events import quote

SPLIT = ["file", "block"]


def text_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all files as ``record``, without headers and blank lines; ``file`` and ``block`` say where each begins.

    Every file begins with a header line.  Quotation marks within values are doubled.
    """
    marks = F.length("value") - F.length(F.replace("value", F.lit('"')))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), (marks % 2).alias("turn"))
    # One row per split: its turns, and those before it in its file.
    splits = lines.groupBy(*SPLIT).agg(F.sum("turn").alias("turns"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("earlier", F.coalesce(F.sum("turns").over(earlier), F.lit(0)))

    def placed(splits: DataFrame) -> DataFrame:
        """The splits' lines without headers; ``before`` counts the turns before a line in its file."""
        within = Window.partitionBy(*SPLIT).orderBy("line")
        turned = F.sum("turn").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("turn")
        numbered = lines.join(splits, SPLIT).withColumns({"before": F.col("earlier") + turned, "number": F.row_number().over(within)})
        return numbered.where("block > 0 OR number > 1")

    whole = placed(splits).where("turn = 0 AND before % 2 = 0").select(*SPLIT, F.col("value").alias("record"))
    # A record's first line has an even number of turns before it, its other lines one more.
    parts = placed(splits.where("turns > 0 OR earlier % 2 = 1")).where("turn = 1 OR before % 2 = 1")
    joined = (parts.groupBy("file", F.expr("before DIV 2").alias("begun"))
              .agg(F.min("block").alias("block"), F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("lines"))
              .select(*SPLIT, F.array_join(F.transform("lines", lambda x: x["value"]), "\n").alias("record")))
    filled = whole.unionByName(joined).where(~F.col("record").isin("", "\r"))
    return filled.withColumn("record", F.regexp_replace("record", r"\r\z", ""))


def parsed_records(records: DataFrame, names: list[str], options: Mapping[str, str]) -> DataFrame:
    """The records' values as text columns."""
    schema = ", ".join(f"{quote(n)} string" for n in names)
    # As a generated row, a record is parsed once; filters on its values would each parse it again.
    return records.select(F.inline(F.array(F.from_csv("record", schema, dict(options)))))
