import pytest
from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from sparkmine.llm.queries import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from sparkmine.runtime import materialize, shared_root
from sparkmine.sources.filesystem import glob
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows_equal, collect_sorted_rows

# Synthetic benchmark question.
QUESTION = generate_text(15, "question")


@pytest.fixture
def folder(frame, tmp_path):
    frame("item_id bigint, text string", [(1, QUESTION)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_its_target_documents(spark, frame, folder):
    clean_texts = [generate_text(100, seed) for seed in range(60)]
    passage = generate_text(70, "passage")
    # Synthetic documents that give each stage one target.
    injected_texts = {
        100: generate_text(100, "junk").replace(" ", "### "),
        101: generate_text(1500, "original"),
        102: generate_text(1500, "original") + " edited",
        103: f"{passage} {generate_text(200, 'first host')}",
        104: f"{generate_text(200, 'second host')} {passage}",
        105: f"{generate_text(100, 'leak')} {QUESTION}",
    }
    rows = make_documents(clean_texts) + [
        (doc_id, text, "en", "web") for doc_id, text in injected_texts.items()
    ]
    frame(DOCUMENT_SCHEMA, rows).withColumn("n_chars", length("text")).write.parquet(
        f"{folder}/documents.parquet"
    )

    texts = dict(
        collect_sorted_rows(
            corpus_pipeline.run(spark, folder).filter("n_tokens = size(token_ids)"),
            "doc_id",
            "text",
        )
    )
    deduplicated_text = texts.pop(104)
    assert texts == dict(enumerate(clean_texts)) | {
        101: injected_texts[101],
        103: injected_texts[103],
    }
    assert (
        deduplicated_text.startswith(generate_text(200, "second host"))
        and len(deduplicated_text) < len(injected_texts[104]) - 300
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]).values())
def test_filter_stage_preserves_clean_rows_and_schema(spark, cluttered, folder, stage):
    documents_df = materialize(
        cluttered(make_edge_case_documents()).withColumn(
            "n_chars", length("text").cast("bigint")
        )
    )
    filtered_df = materialize(stage(spark, documents_df, folder))
    assert filtered_df.dtypes == documents_df.dtypes
    assert filtered_df.filter(
        "n_chars IS DISTINCT FROM length(text) OR key != 'extra'"
    ).isEmpty()
    is_clean = "doc_id BETWEEN 8 AND 39"
    assert collect_sorted_rows(
        filtered_df.filter(is_clean), "doc_id", "text"
    ) == collect_sorted_rows(documents_df.filter(is_clean), "doc_id", "text")
    assert filtered_df.filter("doc_id = 7").count() == (
        1 if stage is corpus_pipeline.drop_near_duplicates else 2
    )


def test_encoding_stage_matches_sentencepiece_on_edge_cases(spark, cluttered, folder):
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    rows = make_edge_case_documents()
    encoded_df = corpus_pipeline.encode_documents(spark, cluttered(rows), folder)
    expected = [(doc_id, tokenizer.encode(text or "")) for doc_id, text, *_ in rows]
    assert_rows_equal(encoded_df.select("doc_id", "token_ids"), expected)


def test_handles_empty_input_and_cleans_up_intermediate_results(spark, frame, folder):
    frame(DOCUMENT_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    paths_before = glob(spark, shared_root(spark), "*")
    assert corpus_pipeline.run(spark, folder).isEmpty()
    assert (
        len(glob(spark, shared_root(spark), "*")) == len(paths_before) + 1
    ), "only the last stage's result is left"
