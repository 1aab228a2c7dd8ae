"""The command line runs a named job over a lake."""

from __future__ import annotations

import os

import pytest

from cinelake.__main__ import main
from cinelake.jobs import JOBS


def test_registry_covers_the_jobs():
    assert len(JOBS) >= 60 and all(callable(f) for f in JOBS.values())


def test_cli_writes_a_job_result(spark, small_lake, scratch, capsys):
    out = os.path.join(scratch, "cli_out")
    assert main(["award_counts", small_lake, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert "wrote" in capsys.readouterr().out


def test_cli_streams_what_landed_since_the_last_run(spark, small_lake, scratch, capsys):
    landed, state = os.path.join(scratch, "cli_landed"), os.path.join(scratch, "cli_state")
    pages = spark.read.parquet(os.path.join(small_lake, "catalog_pages.parquet"))
    counts = []
    for i, part in enumerate(("response_id % 2 = 0", "response_id % 2 = 1")):
        pages.where(part).write.parquet(os.path.join(landed, f"delivery-{i}"))
        assert main(["listing_ingest", landed, "--state", state]) == 0
        counts.append(int(capsys.readouterr().out.split(": ")[1].split()[0]))
    assert 0 < counts[0] < counts[1]
    with pytest.raises(SystemExit):
        main(["listing_ingest", landed])


def test_cli_imports_csv(spark, scratch, capsys):
    folder = os.path.join(scratch, "cli_csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write('1,"two\nlines"\n2,b\n')
    assert main(["import_csv", folder, "--table", "from_cli"]) == 0
    assert "2 rows" in capsys.readouterr().out and spark.table("from_cli").count() == 2
