"""End-to-end tests for each job, from CLI invocation to written output. All input files are synthetic."""

import re
from pathlib import Path

import pytest

from sparkmine.cli import main
from sparkmine.plans.clicks_sql import USER_ROSTER
from sparkmine.plans.queries import QUERIES
from tests.odd_tables import make_edge_case_images
from tests.support import encode_png, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that writes ``files`` to an input directory, runs a job on it and returns the output path."""

    def run_job(job, files, *options):
        for name, content in files.items():
            (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "in" / name).write_bytes(content)
        main([job, str(tmp_path / "in"), str(tmp_path / "out"), *options])
        return str(tmp_path / "out")

    return run_job


def test_readme_query_list_matches_registry():
    section = (
        (Path(__file__).parents[1] / "README.md")
        .read_text("utf-8")
        .split("## Queries")[1]
        .split("##")[0]
    )
    documented_queries = [
        name
        for line in section.splitlines()
        if line.startswith("|")
        for name in line.split("|")[2].split(",")
    ]
    assert set(re.findall(r"`(\w+)`", "".join(documented_queries))) == set(QUERIES)


def test_dbscan(spark, run):
    output_path = run("dbscan", {"points": b"1,0,0\n2,0,4\n3,9,9\n"}, "--eps", "5")
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        (1, 1, 2),
        (2, 1, 2),
        (3, 0, 1),
    ]


def test_loss_points(spark, run):
    output_path = run(
        "loss-points", {"7/1.log": b"starting\nnet epoch: 0 batch: 3 loss: 2e-1\n"}
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        (7, 1, 2, 0, None, 0, 3, 0.2)
    ]


def test_ensemble_reads_files_with_underscore_or_dot_prefix(spark, run):
    file_names = [
        "submission_test_gender_0_0.9.csv",
        "_old_submission_test_gender_1.csv",
        ".submission_test_gender.csv",
    ]
    files = {
        name: b"user_id,gender_0,gender_1\n%d,0.2,0.8\n" % user_id
        for user_id, name in enumerate(file_names)
    }
    lines = [
        line for (line,) in collect_sorted_rows(spark.read.text(run("ensemble", files)))
    ]
    assert lines == ["0,,2", "1,,2", "2,,2", "user_id,predicted_age,predicted_gender"]


def test_list_pictures_includes_files_hidden_by_spark(spark, run):
    png = encode_png(make_edge_case_images()[20])
    valid_files = dict.fromkeys(
        ["a.png", "_DSC0001.png", ".b [1] 5%+é.jpg", "_raw/deep/c.png"], png
    )
    valid_files |= dict.fromkeys(["shot 10:22:07.png", "at 9:30/e.png"], png)
    rejected_files = {
        "_cut.png": png[:-9],
        ".empty.jpeg": b"",
        "_notes.txt": b"text",
        "d.PNG": png,
    }
    actual = collect_sorted_rows(
        spark.read.parquet(run("list-pictures", valid_files | rejected_files))
    )
    expected = [(name, len(png), "ok", 32, 32) for name in valid_files]
    statuses = ["invalid", "invalid", "skipped", "skipped"]
    expected += [
        (name, len(rejected_files[name]), status, None, None)
        for name, status in zip(rejected_files, statuses)
    ]
    assert actual == sorted(expected)


def test_list_pictures_requires_a_directory(run):
    with pytest.raises(NotADirectoryError):
        run("list-pictures", {})


def test_train_images_in_test_only_mode_requires_a_checkpoint(spark, run):
    files = dict.fromkeys(
        ["train/batch.bin", "train/at 9:30.bin", "test/_b.bin", "test/.c.bin"],
        bytes(3073),
    )
    with pytest.raises(FileNotFoundError, match="no checkpoint"):
        run("train-images", files, "--test-only")
    run("train-images", files, "--epochs", "1", "--learning-rate", "0.01")
    assert (
        spark.read.parquet(
            run("train-images", files, "--test-only") + "/test_predictions"
        ).count()
        == 2
    )
