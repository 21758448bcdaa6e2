from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from sparkmine.llm.queries import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path
from sparkmine.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_documents
from tests.support import assert_rows_equal, get_physical_plan


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)


def test_encode_and_decode_match_sentencepiece(cluttered, configure, model):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    processor = SentencePieceProcessor(model_file=model)
    rows = make_edge_case_documents()
    expected_ids = [(doc_id, processor.encode(text or "")) for doc_id, text, *_ in rows]
    encoded_df = encode_pieces(
        cluttered(rows), model, block_bytes=3000, shard_bytes=5000
    )
    assert_rows_equal(
        decode_pieces(encoded_df, model),
        [
            (doc_id, token_ids, processor.decode(token_ids))
            for doc_id, token_ids in expected_ids
        ],
    )
    assert (
        get_physical_plan(encoded_df).count("Exchange") == 2
    ), "only requests and replies may be shuffled"


def test_handles_null_text_and_empty_input(frame, model):
    assert_rows_equal(
        encode_pieces(frame(DOCUMENT_SCHEMA, [(1, None, None, None)]), model), [(1, [])]
    )
    assert decode_pieces(
        encode_pieces(frame(DOCUMENT_SCHEMA, []), model), model
    ).isEmpty()


def test_invalid_utf8_bytes_become_replacement_characters(spark, model):
    # Synthetic text containing an invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert encode_pieces(malformed_df, model, decode=True).first().text == "a�b"


def test_decode_skips_nulls_and_overwrites_text_column(frame, model):
    token_ids = SentencePieceProcessor(model_file=model).encode("word")
    encoded_df = frame(
        "text string, token_ids array<int>",
        [("old", None), ("old", [None, *token_ids])],
    )
    assert_rows_equal(
        decode_pieces(encoded_df, model).select("text"), [("",), ("word",)]
    )


def test_rejects_model_with_pieces_crossing_word_boundaries(frame, model, tmp_path):
    piece = "of▁the".encode()
    proto_entry = b"\x0a%c\x0a%c%b" % (len(piece) + 2, len(piece), piece)
    (tmp_path / "crossing.model").write_bytes(Path(model).read_bytes() + proto_entry)
    with pytest.raises(ValueError, match="crosses a word boundary"):
        encode_pieces(frame(DOCUMENT_SCHEMA, []), str(tmp_path / "crossing.model"))
