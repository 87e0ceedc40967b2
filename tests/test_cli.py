"""The command line runs the batch and stream jobs end to end on the smallest tables."""

from __future__ import annotations

import os

from tillroll import cli, storage


def test_batch_commands(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    done = cli.main(["backfill", "--tables", tables, "--out", str(tmp_path / "sales")])
    assert done["accepted"] + done["rejected"] == done["input_rows"] > 0
    assert cli.main(["catalog", "--tables", tables, "--out", str(tmp_path / "catalog")])["listings"] > 0
    assert cli.main(["report", "--tables", tables, "--out", str(tmp_path / "report")])["rows"] > 0
    assert cli.main(["serving-backfill", "--tables", tables, "--out", str(tmp_path / "store")])["keys"] > 0


def test_stream_command_once(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    args = ["category-stream", "--tables", tables, "--store", str(tmp_path / "store"),
            "--state", str(tmp_path / "state"), "--quarantine", str(tmp_path / "quarantine"), "--checkpoint", str(tmp_path / "ckpt"),
            "--state-partitions", "4", "--once"]
    cli.main(args)
    assert storage.read_latest(spark, str(tmp_path / "store")).count() > 0
    cli.main(args)  # nothing new to read: the store stays as published
    assert len(storage.complete_batches(spark, str(tmp_path / "store"))) == 1
