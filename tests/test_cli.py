"""The command line."""

from __future__ import annotations

import os
import tempfile

from restock.__main__ import main, queries
from restock.plans import catalog


def test_every_query_is_reachable_from_the_command_line():
    assert {"replenishment", "exception_list", "po_documents", "quality_summary"} <= set(queries())


def test_query_and_run_day_commands(spark, small_dir):
    out = tempfile.mkdtemp(prefix="restock-test-cli-")
    assert main(["query", "replenishment", "--base", small_dir, "--out", os.path.join(out, "repl")]) == 0
    assert spark.read.parquet(os.path.join(out, "repl")).count() == catalog.replenishment(spark, small_dir).count()
    assert main(["run-day", "--base", small_dir, "--date", "2026-04-06", "--out", os.path.join(out, "day")]) == 2
    assert main(["run-day", "--base", small_dir, "--date", "2026-04-06", "--out", os.path.join(out, "day"),
                 "--warn"]) == 0
