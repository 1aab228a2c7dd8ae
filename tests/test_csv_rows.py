"""Parallel reading of quoted CSV against Spark's reader, which gives each file to one task."""

from __future__ import annotations

import csv
import os
import random

import pytest

from cinelake.sources.csv_rows import scan_quoted_csv
from cinelake.sources.readers import scan_csv_positional
from cinelake.sources.sinks import CSV_READ_FIDELITY
from tests.oracle import spark_rows


@pytest.fixture
def small_parts(spark):
    """Files are cut every few hundred bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {x: spark.conf.get(x) for x in names}
    spark.conf.set(names[0], "300b")
    spark.conf.set(names[1], "1b")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_one_file_is_read_by_many_tasks(spark, scratch, small_parts):
    rng = random.Random(5)
    value = lambda: rng.choice(["", "a", "line\nbreak", 'say "x"', "\n\n\n", "\r", "é, ü", " padded ", "\\", '"', "w" * 40, "x\n" * rng.choice((1, 400))])
    folder = os.path.join(scratch, "quoted_csv")
    os.makedirs(folder)
    for name in ("a", "b"):
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="", encoding="utf-8") as f:
            out = csv.writer(f, lineterminator="\n", quoting=csv.QUOTE_MINIMAL)
            out.writerow(["id", "title", "x"])
            out.writerows([i, value(), value()] for i in range(400))
            f.write('\n7,"",\n8\n9,a,b')
    got = scan_quoted_csv(spark, folder, **CSV_READ_FIDELITY)
    want = scan_csv_positional(spark, folder, **CSV_READ_FIDELITY, lineSep="\n")
    assert got.schema == want.schema
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(want), key=repr)
    assert got.rdd.getNumPartitions() > 10


def test_open_quote_and_empty_file(spark, scratch, small_parts):
    folder = os.path.join(scratch, "odd_csv")
    os.makedirs(folder)
    open(os.path.join(folder, "z.csv"), "w").close()
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write('1,b\n2,"' + "no end\n" * 200 + "at all")
    got = spark_rows(scan_quoted_csv(spark, folder, **CSV_READ_FIDELITY))
    assert sorted(got) == sorted(spark_rows(scan_csv_positional(spark, folder, **CSV_READ_FIDELITY, lineSep="\n")))
