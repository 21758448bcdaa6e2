"""Streaming tests. Queries are stopped after each input batch, and once forced to replay an already written batch."""

import random

import numpy as np
from sparkmine.sources.filesystem import glob
from sparkmine.sources.tables import SCHEMAS
from sparkmine.streaming.training_monitor import epoch_loss_stream
from tests.support import assert_rows_equal


def folders(tmp_path):
    (tmp_path / "in").mkdir()
    return str(tmp_path / "in"), str(tmp_path / "out")


def delete_checkpoint_commit(tmp_path, batch_id):
    """Delete a batch's commit files to simulate a crash between the sink write and the checkpoint commit."""
    for commit_file in (tmp_path / "out/checkpoint/commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


def test_epoch_loss_stream_handles_duplicate_and_out_of_order_lines(
    spark, frame, tmp_path
):
    input_dir, output_dir = folders(tmp_path)
    # The log lines are synthetic.
    lines = [
        (1, 0, i, f"net epoch: 2 batch: {i} loss: {loss}")
        for i, loss in enumerate(["4", "1", "nan", "7"])
    ]
    for input_batch in (
        [lines[3], lines[0], (1, 0, 9, None)],
        [*lines[:3], (1, 0, 8, "batch loss: 5")],
    ):
        frame(SCHEMAS["training_logs"], input_batch).write.mode("append").parquet(
            input_dir
        )
        result = epoch_loss_stream(spark, input_dir, output_dir).catch_up()
    assert_rows_equal(result, [(1, 0, 2, 3, 4.0, 1.0, 7.0)])
