"""Small edge-case tables covering nulls, non-finite numbers, duplicates, ties, hot keys and corrupt files.

All data is synthetic, including the corrupt log lines and images.
"""

import math
import random

import numpy as np
from sparkmine.plans.click_features import SEQUENCE_FIELDS
from tests.support import encode_png

NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
HOT_USER_ID = 7


def _maybe_replace(rng, value, replacements=(None,), share=0.06):
    return rng.choice(replacements) if rng.random() < share else value


def _make_click_tables(rng):
    user_ids = [-3, *range(1, 60), 2**40]
    clicks = [
        (
            HOT_USER_ID if rng.random() < 1 / 3 else rng.choice(user_ids),
            _maybe_replace(rng, rng.randint(1, 91)),
            _maybe_replace(rng, 5 if rng.random() < 1 / 3 else rng.randint(1, 45)),
            _maybe_replace(rng, rng.choice([1, 1, 1, 2, 10, 400])),
            _maybe_replace(rng, "train", ["test"], 0.1),
            rng.choice([-8, 0, 1, 7, 8, 56, 57, 84, 85, 105]),
        )
        for _ in range(600)
    ]
    clicks += [
        (*click[:4], rng.choice(["train", "test"]), rng.choice([8, 105]))
        for click in rng.sample(clicks, 40)
    ]
    clicks += [
        (70, 3, 5, 1, "test", 1),
        (71, 3, 5, 1, "train", 1),
        (72, 3, 5, 1, "train", 1),
        (72, 3, 5, 1, "test", 105),
    ]
    raw_ids = [
        "9",
        "10",
        "007",
        "\\N",
        None,
        "",
        " 4",
        "4\n",
        "-2",
        "1.5",
        "٣",
        "9" * 18,
        "9" * 19,
        'a,"b',
    ]
    ads = [
        (
            creative_id,
            _maybe_replace(rng, creative_id // 2),
            raw_ids[creative_id % 14],
            _maybe_replace(rng, creative_id % 6 + 1),
        )
        + (
            _maybe_replace(rng, creative_id % 7),
            _maybe_replace(rng, str(creative_id % 9 + 5), raw_ids, 0.2),
        )
        for creative_id in range(1, 41)
    ]
    labels = [
        (user_id, rng.randint(1, 10), rng.randint(1, 2))
        for user_id in [*user_ids[:40], user_ids[-1], 900, 901]
    ]
    vectors = [
        (
            field,
            token,
            _maybe_replace(rng, rng.randint(2, 999), share=0.2),
            [rng.uniform(-2, 1) for _ in range(16)],
        )
        for field in SEQUENCE_FIELDS
        for token in ["-1", "007", "é", *map(str, range(1, 30, 2)), "19000"]
    ]
    return {
        "click_log": clicks,
        "ad_catalog": ads + ads[::2],
        "user_labels": labels,
        "token_vectors": vectors,
    }


def _make_predictions(rng):
    file_names = [
        *(
            f"submission_dev_{target}_{fold}.csv"
            for target in ("age", "gender")
            for fold in (0, 1)
        ),
        "submission_dev_gender_2.csv",
        "submission_dev_age_10.csv",
        "submission_test_age_0_0.41.csv",
        "submission_test_age_0_0.39.csv",
        "submission_test_gender_1_1.csv",
        "old submission_test_age+submission_test_gender (50%).csv",
        "Submission_Test_Age_0_0.5.csv",
    ]
    rows = [
        (
            rng.randint(1, 50),
            file_name,
            *(
                _maybe_replace(
                    rng, rng.choice([0, 0.1, 0.5, 0.7]), NON_FINITE_VALUES, 0.03
                )
                for _ in range(12)
            ),
        )
        for file_name in file_names
        for _ in range(25)
    ]
    return [*rows, *rows[::9], (99, file_names[6], *[None] * 12)]


def _make_churn_tables(rng):
    labels = [(user_id, user_id % 2) for user_id in range(2, 62)]
    feature_files = [
        ("basic", 0),
        ("diff", 0),
        *(("all", fold) for fold in range(1, 6)),
    ]
    features = [
        (
            user_id,
            name,
            fold,
            1,
            3.0,
            _maybe_replace(rng, rng.choice([2, 9, 10])),
            _maybe_replace(rng, rng.choice([-5, 1, 70000])),
        )
        + tuple(
            (
                0.1
                if column == 7
                else _maybe_replace(rng, rng.gauss(user_id % 2, 1), NON_FINITE_VALUES)
            )
            for column in range(15)
        )
        for name, fold in feature_files
        for user_id in range(60)
    ]
    fold_assignments = [
        (user_id, fold, "dev" if user_id % 5 == fold or fold == 5 else "train")
        for user_id in range(64)
        for fold in range(1, 6)
    ]
    return {
        "churn_features": features,
        "churn_labels": labels,
        "churn_folds": [*fold_assignments, *fold_assignments[::7], (2, 1, "dev")],
    }


def _make_specimens(rng):
    rows = []
    for index in range(150):
        site, label = 1 if index % 3 == 0 else rng.randint(2, 14), (
            index % 3 if index % 2 else rng.randint(0, 2)
        )
        coordinates = [
            rng.randint(0, 7) + 40 if site < 3 else round(rng.gauss(7 * site, 2), 3)
            for _ in range(2)
        ]
        features = [
            round(rng.gauss(2 + 2 * (axis == label), 0.6), 1) for axis in range(4)
        ]
        numeric_values = [
            _maybe_replace(rng, float(value), NON_FINITE_VALUES, 0.02)
            for value in coordinates + features
        ]
        rows.append(
            (
                site,
                "test" if index % 5 == 0 else "train",
                *numeric_values,
                _maybe_replace(rng, label, [None, 7, -1]),
            )
        )
    rows += [
        *rows[:6],
        (1, "train", -0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0),
        (1, "test", 0.0, 2.0, 0.1, 0.1, 0.1, 0.1, 1),
    ]
    rows += [(20, "test", -5000.0, 9000.0, 900.0, -900.0, 3.0, 4.0, 2)]
    return [(3 * index - 10, *row) for index, row in enumerate(rows)]


def _make_training_logs(rng):
    prefix = "2024-03-05 10:22:07.418 [INFO] 4711 net "
    noise_lines = [
        None,
        "",
        "batch loss: 1e999",
        "batch loss: nan",
        "batch Loss: 2",
        " loss: 3",
        "größe\tbatch loss: +4.e-2 \r",
    ]
    noise_lines += [
        "2024-02-30 10:22:07.418 batch: 1234567890 epoch: 1234567890 epoch: 3 loss: -.5",
        "batch\rloss: 1",
    ]
    noise_lines += [
        f"{prefix}epoch: 1 target: age val_loss: -1 acc: 0.9",
        f"{prefix}epoch: 1 target: age val_loss: 1 acc: 0.9 x",
    ]
    rows = []
    for run_key, n_epochs in {
        (1, 0): 70,
        (1, 1): 30,
        (1, 2): 3,
        (2, 0): 5,
        (3, 1): 2,
    }.items():
        lines = []
        for epoch in [*range(n_epochs), 1]:
            accuracy_fields = rng.choice(
                ["", "correct: 0 total: 0 ", f"correct: {rng.randint(0, 9)} total: 9 "]
            )
            lines.append(
                f"{prefix}epoch: {epoch} batch: 0 {accuracy_fields}loss: {rng.random():.3g}"
            )
            for target in ("age", "gender"):
                loss = (
                    0.1
                    if epoch == 66
                    else max(0.5, 1 - epoch / (10 if target == "age" else 80))
                )
                lines.append(
                    f"{prefix}epoch: {epoch * 999} target: {target} val_loss: {loss:.3f} acc: {rng.randint(0, 9) / 10} "
                )
            lines.append(rng.choice(noise_lines))
        rows += [(*run_key, 1 + 700 * index, line) for index, line in enumerate(lines)]
    return [*rows, *rows[::11], (3, 0, 1, None)]


def make_edge_case_images():
    """Return the ``(row, column, channel)`` pixel arrays of the valid images, keyed by file ID."""
    rng = np.random.default_rng(3)
    shapes = {
        20: (32, 32, 3),
        21: (7, 50, 1),
        22: (41, 9, 4),
        23: (1, 1, 3),
        24: (64, 48, 2),
    }
    return {
        file_id: rng.integers(0, 256, shape, np.uint8)
        for file_id, shape in shapes.items()
    }


def _make_image_files(rng):
    def make_record(label):
        return bytes([label]) + rng.randbytes(3072)

    constant_record = bytes([3]) + bytes([200]) * 3072
    batches = [
        make_record(0) + make_record(255) + make_record(9) + make_record(1)[:100],
        constant_record + constant_record,
        None,
        b"",
        make_record(4) + make_record(10),
    ]
    files = [
        (file_id, "train" if file_id < 4 else "test", "batch.bin", content)
        for file_id, content in enumerate(batches)
    ]
    file_names = ["a.png", "b c.jpg", "größe [1].jpeg", "_nodotpng", "100%.png"]
    files += [
        (file_id, "predict", file_name, encode_png(pixels))
        for file_name, (file_id, pixels) in zip(
            file_names, make_edge_case_images().items()
        )
    ]
    valid_png = files[-1][3]
    gif = b"GIF89a\1\0\1\0\x80\0\0\0\0\0\xff\xff\xff,\0\0\0\0\1\0\1\0\0\2\2D\1\0;"
    invalid_contents = [None, b"", b"text", valid_png[:200], valid_png[:-5], gif]
    files += [
        (30 + index, "predict", "bad.png", content)
        for index, content in enumerate(invalid_contents)
    ]
    return [
        *files,
        (40, "predict", "a.PNG", valid_png),
        (41, "predict", "a.png.bak", valid_png),
    ]


def _make_documents(rng):
    texts = [
        None,
        "",
        " ?! ",
        "Don't re-run\tthe\vJOB",
        "ΟΔΟΣ İstanbul «naïve» x y",
        "the the\r\nthe",
    ]
    words = ["the", "The,", "cat", "dog.", "ran", "sat", "far", "x1"]
    texts += [
        " ".join(["the", *rng.choices(words, k=rng.randint(0, 4))]) for _ in range(24)
    ]
    sources = [None, "b", "B", "ä", "a10", "a9"]
    return [
        (doc_id, text, rng.choice(["en", "de"]), rng.choice(sources))
        for doc_id, text in enumerate(texts)
    ]


def _make_embeddings(rng):
    vectors = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(30)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        [None] + [1.0] * 63,
        [math.nan] * 64,
    ]
    return list(
        enumerate([*vectors, *invalid_vectors, vectors[0], vectors[0], vectors[5]])
    )
