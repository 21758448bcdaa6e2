import io
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import asc_nulls_last, xxhash64
from tokenizers import Tokenizer

from sparkmine.llm.bit_packing import (
    PackedIdReader,
    required_bit_width,
    pack_ids,
    write_packed,
)
from sparkmine.llm.queries import BYTE_TOKENIZER_FILE, resolve_tokenizer_path
from sparkmine.llm.token_files import TokenFiles, write_token_files
from tests.llm.corpus import DOCUMENT_SCHEMA, make_documents, make_edge_case_documents
from tests.support import assert_rows_equal


@pytest.mark.parametrize("bits", [1, 3, 8, 15, 16, 17, 31, 32])
def test_packed_ids_are_dense_and_support_random_access(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001)
    packed_int = sum(value << bits * index for index, value in enumerate(ids.tolist()))
    assert pack_ids(ids, bits) == packed_int.to_bytes((1001 * bits + 7) // 8, "little")

    stream = io.BytesIO()
    assert (
        write_packed(stream, np.split(ids, [0, 5, 200, 201]), bits, block_ids=64)
        == 1001
    )
    reader = PackedIdReader(pa.BufferReader(stream.getvalue()))
    for start, stop in [
        (0, 1001),
        (0, 0),
        (63, 65),
        (64, 128),
        (999, 1001),
        (1001, 1001),
    ]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()


def test_bit_widths_are_minimal_and_invalid_input_is_rejected():
    assert [
        required_bit_width(vocab_size)
        for vocab_size in (1, 2, 3, 256, 257, 32000, 50257)
    ] == [1, 1, 2, 8, 9, 15, 16]
    with pytest.raises(ValueError, match="4 bits"):
        pack_ids(np.array([16]), 4)
    with pytest.raises(ValueError, match="not a whole file"):
        PackedIdReader(pa.BufferReader(b"cut short"))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("name", "end_id", "bits"),
    [(BYTE_TOKENIZER_FILE, 0, 16), ("word_bpe_49k.json", 70_000, 17)],
)
def test_token_files_match_reference_tokenizer_in_doc_id_order(
    spark, cluttered, tmp_path, name, end_id, bits
):
    fragments = [*"ab Z7é.,!)  \n\n\t\xa0\x1c\u2003", "'s", "'", "<|endoftext|>"]
    random_texts = [
        "".join(random.Random(seed).choices(fragments, k=400)) for seed in range(30)
    ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    documents_df = cluttered(
        make_edge_case_documents() + make_documents(random_texts, first_id=1000)
    )
    token_stream, expected = [], []
    for row in documents_df.orderBy(
        asc_nulls_last("doc_id"), xxhash64("text")
    ).collect():
        token_ids = [
            *tokenizer.encode(row.text or "", add_special_tokens=False).ids,
            end_id,
        ]
        expected.append((row.doc_id, len(token_stream), token_ids))
        token_stream += token_ids

    write_token_files(
        documents_df, str(tmp_path), resolve_tokenizer_path(name), end_id, block_ids=64
    )
    # Simulate a partial shard left behind by a failed task.
    (tmp_path / "shard-lost.tokens").write_bytes(b"unfinished")
    token_files = TokenFiles(str(tmp_path))
    assert_rows_equal(token_files.documents(spark), expected)
    assert (token_files.bits, len(token_files)) == (bits, len(token_stream)) and len(
        list(tmp_path.glob("*.parquet"))
    ) > 1
    assert token_files.read(7, len(token_stream) - 3).tolist() == token_stream[7:-3]


def test_empty_input_writes_empty_stream_and_overwrite_is_rejected(
    spark, frame, tmp_path
):
    args = (
        frame(DOCUMENT_SCHEMA, []),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE),
        0,
    )
    write_token_files(*args)
    assert (
        len(TokenFiles(str(tmp_path))) == 0
        and TokenFiles(str(tmp_path)).documents(spark).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_token_files(*args)
