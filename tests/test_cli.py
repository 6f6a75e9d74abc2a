"""The command line lists every query and runs one."""

from __future__ import annotations

import os
import tempfile

from rankmart import cli


def test_runs_a_query_with_parameters(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    cli.main(["query", "quarterly_publisher_ranking", "--tables", sf0001,
              "--param", "start=2022-01-01", "--param", "end=2022-12-31", "--param", "k=2",
              "--out", out])
    rows = spark.read.parquet(out).collect()
    assert rows and all(r.published_year == 2022 and r.ranking <= 2 for r in rows)
