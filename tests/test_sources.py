"""Tests for the readers and writers. All file contents, including the malformed ones, are synthetic."""

import gzip

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from sparkmine.sources.checkpoints import Checkpoint, CheckpointFolder, load_tensors
from sparkmine.sources.csv_files import scan_csv, write_csv
from sparkmine.sources.logs import (
    scan_numbered_lines,
    scan_run_files,
    write_numbered_lines,
)
from sparkmine.sources.numeric_text import scan_vectors
from sparkmine.sources.tables import SCHEMAS
from tests.support import assert_rows_equal, collect_sorted_rows

JOB_FAILURE_EXCEPTIONS = (PySparkException, Py4JJavaError)


def test_scan_csv_resolves_columns_by_name(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b"note,b,a\nx,\\N,1\ny,2,\n"))
    assert_rows_equal(
        scan_csv(spark, str(tmp_path), "a int, b int"), [(1, None), (None, 2)]
    )


def test_csv_round_trip(spark, frame, tmp_path):
    rows = [(1, ' a,"b ', 0.1), (2, None, None), (2, "back\\slash", float("inf"))]
    write_csv(frame("fold int, text string, v double", rows), str(tmp_path), ["fold"])
    assert_rows_equal(
        scan_csv(
            spark,
            str(tmp_path),
            "fold int, text string, v double",
            partition_by=["fold"],
        ),
        rows,
    )


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_scan_csv_raises_on_missing_file_missing_column_or_header_mismatch(
    spark, tmp_path
):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    with pytest.raises(FileNotFoundError, match="nowhere.csv"):
        scan_csv(spark, str(tmp_path / "nowhere.csv"), "a int")
    with pytest.raises(ValueError, match="lacks the column.* c"):
        scan_csv(spark, str(tmp_path), "a int, c int")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        scan_csv(spark, str(tmp_path), "a int, b int").collect()


def test_scan_vectors_skips_each_file_header_and_rejects_malformed_lines(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "120,4,3\n1.5,-2e1,0\n120,4,3\n1,NA,0\n1,2,0.5\n1,2,0\x1f9\n"
    )
    (tmp_path / "b.csv").write_text(
        "x,y,label\r\n1.5,-2e1,0\r\n1,2\r\nInfinity,2,1\r\n"
    )
    vectors_df, rejected_df = scan_vectors(
        spark, str(tmp_path), 2, header=True, label=True
    )
    assert collect_sorted_rows(vectors_df) == [
        ([1.5, -20], 0),
        ([1.5, -20], 0),
        ([120, 4], 3),
    ]
    assert [file_name for file_name, _ in collect_sorted_rows(rejected_df)] == [
        "a.csv"
    ] * 3 + ["b.csv"] * 2


def test_scan_vectors_accepts_only_finite_decimals(spark, tmp_path):
    (tmp_path / "rows").write_text(
        "\n".join([" -1.5e2 ", ".5", "1e999", "NaN", "1d", "0x1p3", "NA"])
    )
    vectors_df, rejected_df = scan_vectors(spark, str(tmp_path), 1)
    assert (
        collect_sorted_rows(vectors_df) == [([-150],), ([0.5],)]
        and rejected_df.count() == 5
    )


def test_scan_vectors_parses_thousands_of_values_per_line(spark, tmp_path):
    (tmp_path / "rows").write_text(",".join(map(str, range(5000))))
    assert collect_sorted_rows(scan_vectors(spark, str(tmp_path), 5000).vectors) == [
        (list(range(5000)),)
    ]


def test_scan_vectors_splits_on_whitespace_and_prepends_intercept(spark, tmp_path):
    (tmp_path / "rows").write_text(" \t0.5   2\t1 \n")
    result = scan_vectors(
        spark, str(tmp_path), 2, separator=None, label=True, intercept=True
    )
    assert collect_sorted_rows(result.vectors) == [([1, 0.5, 2], 1)]


def test_log_round_trip_preserves_line_numbers(spark, frame, tmp_path):
    rows = [(1, 0, 1, "tab\tand return\r"), (1, 0, 2, ""), (1, 0, 3, None)]
    write_numbered_lines(frame(SCHEMAS["training_logs"], rows), str(tmp_path))
    (tmp_path / "stray.txt").write_text("no numbers here\n")
    assert collect_sorted_rows(scan_numbered_lines(spark, str(tmp_path))) == rows


def test_scan_run_files_numbers_lines_across_input_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    (tmp_path / "12").mkdir()
    for run in (0, 1):
        (tmp_path / f"12/{run}.log").write_text(
            "".join(f"line {line_no}\n" for line_no in range(1, 201))
        )
    expected = [
        (12, run, line_no, f"line {line_no}")
        for run in (0, 1)
        for line_no in range(1, 201)
    ]
    assert collect_sorted_rows(scan_run_files(spark, str(tmp_path))) == expected


def test_load_tensors_validates_names_and_shapes(frame):
    weights_df = frame(SCHEMAS["model_weights"], [("w", [2, 3], [1, 2, 3, 4, 5, 6])])
    assert load_tensors(weights_df, {"w": (2, 3)})["w"].tolist() == [
        [1, 2, 3],
        [4, 5, 6],
    ]
    with pytest.raises(LookupError, match="no tensor 'b'"):
        load_tensors(weights_df, {"b": (2,)})
    with pytest.raises(ValueError, match=r"expected \(3, 2\)"):
        load_tensors(weights_df, {"w": (3, 2)})


def test_loads_latest_complete_checkpoint(spark, tmp_path):
    checkpoint_folder = CheckpointFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        checkpoint_folder.load({"w": (1,)})
    for epoch in (1, 2):
        checkpoint_folder.save(Checkpoint({"w": np.array([epoch / 3])}, epoch, 0.5))
    (tmp_path / "_draft-0").write_bytes(b"PAR1 cut short")
    loaded = checkpoint_folder.load({"w": (1,)})
    assert (loaded.tensors["w"].tolist(), loaded.epoch, loaded.score) == (
        [2 / 3],
        2,
        0.5,
    )
