"""Records with newlines in their values, read by many tasks; all values are made up for the test."""

from __future__ import annotations

import csv
import os
import random

from eventwide.session import work_folder
from eventwide.sources.history import read_history_csv
from eventwide.sources.records import text_records


def test_one_file_is_split_within_values(spark):
    rng = random.Random(5)
    folder = work_folder(spark, "records").removeprefix("file:")
    os.makedirs(folder)
    made = []
    for name in ("a", "b"):
        values = ["plain", "", 'say "x"', "two\nlines", "a;b", "\n\n\n", "crlf\r\nhere", ' "" ', "x" * 300, "\n".join('"%d"' % i for i in range(200))]
        rows = [(f"{name}{i}", rng.choice(values), rng.choice(values)) for i in range(300)]
        with open(f"{folder}/{name}.csv", "w", newline="") as f:
            out = csv.writer(f, delimiter=";", lineterminator="\r\n" if name == "b" else "\n")
            out.writerows([("proc_inst_id_", "text_", "text2_"), *rows])
        made += rows
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        blocks = text_records(spark, folder).select("file", "block").distinct().count()
        got = read_history_csv(spark, folder, ";", multi_line=True).select("proc_inst_id_", "text_", "text2_").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)
    assert blocks > 50
    assert sorted((a, b or "", c or "") for a, b, c in got) == sorted(made)


def export(spark, *texts: str) -> str:
    """A folder with a file for each text."""
    folder = work_folder(spark, "export").removeprefix("file:")
    os.makedirs(folder)
    for i, text in enumerate(texts):
        with open(f"{folder}/{i}.csv", "w", newline="") as f:
            f.write(text)
    return folder


def test_odd_rows_of_an_export(spark):
    """Blank ids go; repeated rows, headers among the rows and quoted empty values stay; a value never closed takes the rest of its file."""
    head = "proc_inst_id_;text_\n"
    folder = export(spark, "", head, head + "a;x\na;x\n;x\n\"\";x\nnull;x\n\n\r\n \n" + head + "b;\nc;\"\"\nd\ne;\"1\n\n2\"\n", head + "f;\"1\ng;2\n", head + "h;3")
    got = read_history_csv(spark, folder, multi_line=True).select("proc_inst_id_", "text_").collect()
    want = [("a", "x"), ("a", "x"), (" ", None), ("proc_inst_id_", "text_"), ("b", None), ("c", ""), ("d", None), ("e", "1\n\n2"), ("f", "1\ng;2"), ("h", "3")]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_large_exports_are_read_twice_and_parsed_once(spark):
    """One scan counts what opens and closes values, one takes the lines; rows without an instance are found without parsing again."""
    folder = export(spark, "proc_inst_id_;text_\na;1\nb;\"2\n3\"\n")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # small tables are joined as large ones are
    try:
        table = read_history_csv(spark, folder, multi_line=True)
        assert len(table.collect()) == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    plan = table._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan text") == 2
    assert plan.count("from_csv(") == 1
