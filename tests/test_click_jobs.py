from pathlib import Path

import numpy as np
import pytest
from sparkmine.plans import click_features, click_updates
from sparkmine.plans.click_features_sql import (
    USER_ACTIVITY_PROFILE,
    USER_CLICK_SEQUENCES,
)
from sparkmine.plans.clicks import ClickInputs
from sparkmine.plans.clicks_sql import USER_ROSTER
from sparkmine.sources.tables import SCHEMAS
from tests.support import collect_sorted_rows, run_sql


def test_merge_accepts_partial_weeks_but_rejects_modified_days(frame, tmp_path):
    def merge_days(*days):
        click_log_df = frame(
            SCHEMAS["click_log"], [(1, 1, 5, 1, "train", day) for day in days]
        )
        return collect_sorted_rows(
            click_updates.merge_deliveries(click_log_df, str(tmp_path)),
            "last_arrival_day",
            "copies",
        )

    assert merge_days(1, 3, 3) == [(3, 3)]
    assert merge_days(1, 3, 3, 5) == [(5, 4)]
    assert merge_days(6) == [(6, 5)]
    for days in [(3, 3, 3, 7), (2,)]:
        with pytest.raises(ValueError, match=rf"day\(s\) \[{days[0]}\] differ"):
            merge_days(*days)


def test_adjacent_tokens_have_similar_embeddings(spark, tiny_folder, tmp_path):
    embeddings = click_features.sequence_embeddings(
        spark, tiny_folder, str(tmp_path)
    ).toPandas()
    sequences = run_sql(tiny_folder, USER_CLICK_SEQUENCES).to_pandas().dropna()
    assert len(list(tmp_path.glob("field=*"))) == 8
    for field, field_embeddings in embeddings.groupby("field"):
        tokens = sequences[f"sequence_text_user_id_{field}"].str.split().explode()
        assert (
            dict(zip(field_embeddings.token, field_embeddings.occurrences))
            == tokens.value_counts().to_dict()
        )

    day_embeddings = embeddings[embeddings.field == "time"].set_index("token").vector
    vectors = np.stack(
        day_embeddings[
            sequences.sequence_text_user_id_time.str.split().explode()
        ].tolist()
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacent_similarity, random_similarity = (
        np.mean((vectors * paired_vectors).sum(axis=1))
        for paired_vectors in (
            np.roll(vectors, 1, 0),
            np.random.default_rng(0).permutation(vectors),
        )
    )
    assert vectors.shape[1] == 128 and adjacent_similarity > random_similarity + 0.1
