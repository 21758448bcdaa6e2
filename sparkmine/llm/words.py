"""Word splitting, dictionary encoding, and 64-bit hash keys for word shingles."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sparkmine.llm.batches import (
    split_rows_by_size,
    to_binary_array,
    flatten_strings,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_size,
)

# Texts are split this many bytes at a time to bound the size of temporary arrays.
SLICE_BYTES = 4 << 20
_WORDS_PER_RESULT_BATCH = 1 << 18
_CHUNKS_PER_CALL = 1 << 14
# Must be odd so that multiplication modulo 2**64 loses no bits of a key.
KEY_MULTIPLIER = 0x2545F4914F6CDD1D

Splitter = Callable[[pa.Array], pa.ListArray]


def _build_normalization_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases ASCII letters and maps ``separators`` to spaces."""
    uppercase = string.ascii_uppercase.encode()
    return bytes.maketrans(
        uppercase + separators, uppercase.lower() + b" " * len(separators)
    )


_WHITESPACE_TABLE = _build_normalization_table(string.whitespace.encode())
_PUNCTUATION_TABLE = _build_normalization_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def _normalize_and_split(texts: pa.Array, table: bytes) -> pa.ListArray:
    data, offsets = flatten_strings(texts)
    parts = pc.ascii_split_whitespace(
        to_binary_array(data.tobytes().translate(table), offsets).view(pa.string())
    )
    non_empty = pc.binary_length(parts.values).to_numpy() > 0
    return to_list_array(
        parts.values.view(pa.binary()).filter(non_empty),
        lengths_to_offsets(non_empty)[parts.offsets.to_numpy()],
    )


def spaced_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, lowercasing ASCII letters."""
    return _normalize_and_split(texts, _WHITESPACE_TABLE)


def alphanumeric_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into runs of ASCII letters, digits and non-ASCII characters, lowercasing ASCII letters."""
    return _normalize_and_split(texts, _PUNCTUATION_TABLE)


def _byte_membership_mask(data: np.ndarray, characters: str) -> np.ndarray:
    table = bytes(chr(code) in characters for code in range(128)) + bytes(128)
    return np.frombuffer(data.tobytes().translate(table), bool)


def space_led_chunks(
    texts: pa.Array, blanks: str = " ", marks: str = ""
) -> pa.ListArray:
    """Split each text into chunks that concatenate back to the original.

    Splits before every space (and line feed, if it is in ``blanks``) that does not follow a character in
    ``blanks``. Also splits before any ASCII character in ``marks`` that follows an ASCII letter.
    """
    data, offsets = flatten_strings(texts)
    candidates = np.flatnonzero(
        _byte_membership_mask(data, " " + "\n" * ("\n" in blanks) + marks)
    )
    excluded = _byte_membership_mask(data[candidates], marks) & ~_byte_membership_mask(
        data[candidates - 1], string.ascii_letters
    )
    encoded_blanks = [blank.encode() for blank in blanks]
    preceding_bytes = np.zeros(len(candidates), np.int64)
    for size in range(1, max(map(len, encoded_blanks)) + 1):
        preceding_bytes |= data.take(candidates - size, mode="clip").astype(
            np.int64
        ) << 8 * (size - 1)
        excluded |= np.isin(
            preceding_bytes,
            [int.from_bytes(blank) for blank in encoded_blanks if len(blank) == size],
        )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[~excluded]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_list_array(
        to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def hash_keys(values: Iterable[bytes]) -> np.ndarray:
    """Hash each byte string to a signed 64-bit key."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64).view(np.int64)


def encode_chunks(
    chunks: pa.Array, encode: Callable[[list[str]], list[list[int]]]
) -> pa.ListArray:
    """Return the token IDs of each chunk, calling the tokenizer's ``encode`` on batches of bounded size."""
    strings = chunks.view(pa.string())
    batches = (
        strings.slice(start, _CHUNKS_PER_CALL)
        for start in range(0, len(strings), _CHUNKS_PER_CALL)
    )
    token_ids = [
        pa.array(
            encode(batch.to_numpy(zero_copy_only=False).tolist()), pa.list_(pa.int32())
        )
        for batch in batches
    ]
    return pa.chunked_array(token_ids, pa.list_(pa.int32())).combine_chunks()


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words for a batch of texts. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> EncodedWords:
        """Dictionary-encode an array that holds one list of words per text."""
        encoded = word_lists.values.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy().astype(np.int64),
        )

    @classmethod
    def concatenate(cls, parts: Sequence[EncodedWords]) -> EncodedWords:
        """Concatenate the texts of all parts, merging their vocabularies."""
        if len(parts) == 1:
            return parts[0]
        merged = pa.concat_arrays(
            [part.vocabulary for part in parts]
        ).dictionary_encode()
        code_maps = np.split(
            merged.indices.to_numpy(),
            np.cumsum([len(part.vocabulary) for part in parts]),
        )
        codes = np.concatenate(
            [code_map[part.codes] for code_map, part in zip(code_maps, parts)]
        )
        return cls(
            merged.dictionary,
            codes,
            lengths_to_offsets(np.concatenate([part.lengths for part in parts])),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def vocabulary_keys(self) -> np.ndarray:
        """Return the hash key of each vocabulary entry."""
        return hash_keys(self.vocabulary.to_numpy(zero_copy_only=False))

    def shingle_keys(self, width: int) -> list[np.ndarray]:
        """Hash the shingle starting at each word, for sizes 1 to ``width``. Shingles may cross text boundaries."""
        keys = [self.vocabulary_keys()[self.codes]]
        for shift in range(1, width):
            keys.append(keys[-1] * KEY_MULTIPLIER + np.roll(keys[0], -shift))
        return keys

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Decode the given word spans into lists of strings."""
        return to_list_array(
            self.vocabulary.view(pa.string()).take(
                self.codes[concat_ranges(starts, lengths)]
            ),
            lengths_to_offsets(lengths),
        )

    def substituted(
        self, replacements: pa.ListArray
    ) -> Iterator[tuple[slice, pa.ListArray]]:
        """Map each word to its list in ``replacements``. Yield batches of (row slice, flattened list per text)."""
        for start, stop in split_rows_by_size(self.offsets, _WORDS_PER_RESULT_BATCH):
            offsets = self.offsets[start : stop + 1]
            by_word = replacements.take(self.codes[offsets[0] : offsets[-1]])
            yield slice(start, stop), to_list_array(
                by_word.values, by_word.offsets.to_numpy()[offsets - offsets[0]]
            )


def iter_word_blocks(
    batches: Iterable[pa.RecordBatch],
    splitter: Splitter,
    block_bytes: int = SLICE_BYTES,
) -> Iterator[tuple[pa.RecordBatch, EncodedWords]]:
    """Yield the non-text columns and encoded words for each block of up to about ``block_bytes`` of text."""
    slices = split_batches_by_size(batches, min(block_bytes, SLICE_BYTES))
    # take() copies the non-text columns so that they do not keep the batch's text buffers in memory.
    encoded = (
        (
            batch.drop_columns(["text"]).take(np.arange(batch.num_rows)),
            EncodedWords.of(splitter(batch["text"])),
        )
        for batch in slices
    )
    for block in batched(encoded, max(1, block_bytes // SLICE_BYTES)):
        metadata_batches, words = zip(*block)
        yield pa.concat_batches(metadata_batches), EncodedWords.concatenate(words)
