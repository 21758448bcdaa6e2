import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkmine.llm import words
from sparkmine.llm.batches import decode_varints, split_batches_by_size, encode_varints
from sparkmine.llm.key_filter import BloomFilter
from sparkmine.llm.ngrams import factorize_keys
from tests.llm import corpus

TEXTS = st.lists(
    st.text(st.sampled_from("aB7é漢 \t\n  .-_"), max_size=30), min_size=1, max_size=6
)
fast_settings = settings(deadline=None, database=None, max_examples=60)


def decode_words(word_lists):
    return [
        [word.decode() for word in word_list] for word_list in word_lists.to_pylist()
    ]


@fast_settings
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_varints_round_trip_including_sliced_arrays(values):
    encoded = encode_varints(
        np.array(values, np.int64), np.array([0, len(values) // 2, len(values)])
    )
    assert decode_varints(encoded).tolist() == values
    assert decode_varints(encoded[1:]).tolist() == values[len(values) // 2 :]


@fast_settings
@given(st.lists(st.integers(-9, 9) | st.integers(-(2**63), 2**63 - 1), min_size=1))
def test_factorize_keys_distinguishes_keys_differing_only_in_low_bits(keys):
    unique_keys, indices = factorize_keys(np.array(keys))
    assert (
        unique_keys.tolist() == sorted(set(keys))
        and unique_keys[indices].tolist() == keys
    )


@fast_settings
@given(TEXTS)
def test_word_splitting_matches_regex_reference(texts):
    sliced = pa.array(["skipped", *texts])[1:]
    assert decode_words(words.spaced_words(sliced)) == list(
        map(corpus.lower_words, texts)
    )
    assert decode_words(words.alphanumeric_words(sliced)) == list(
        map(corpus.alphanumeric_words, texts)
    )
    assert [
        "".join(chunks) for chunks in decode_words(words.space_led_chunks(sliced))
    ] == texts


def test_batch_size_is_bounded_without_splitting_texts():
    texts = ["", "a" * 5000, *["b" * 100] * 50]
    batches = list(split_batches_by_size([pa.record_batch({"text": texts})], 1000))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert max(batch.num_rows for batch in batches) <= 10


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(frame):
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 20_000)
    matched_indices = BloomFilter(
        frame("key bigint", [(key,) for key in keys[:5000].tolist()]), "key"
    ).passing(keys)
    assert (
        matched_indices[:5000].tolist() == list(range(5000))
        and len(matched_indices) < 5010
    )
