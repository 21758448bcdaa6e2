"""N-gram extraction for language models. A text's tokens are its words followed by one end token.

Each n-gram is identified by a 64-bit hash key. Among ten trillion distinct n-grams, fewer than one in a million
collides with another.
"""

from __future__ import annotations

import numpy as np

from sparkmine.llm.words import KEY_MULTIPLIER, EncodedWords, hash_keys


def start_context_key(length: int) -> int:
    """Return the key of the ``length`` start symbols that pad a text. The empty context has key 0."""
    return int(hash_keys([b" start" * length])[0]) if length else 0


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equivalent to ``np.unique(keys, return_inverse=True)``, but about three times as fast for hashes.

    ``np.sort`` is much faster than ``argsort``, so each key's index is packed into its low bits. This only misorders
    keys whose remaining bits are equal, which a second sort of the nearly sorted keys corrects.
    """
    index_mask = (1 << len(keys).bit_length()) - 1
    sort_indices = np.sort((keys & ~index_mask) | np.arange(len(keys))) & index_mask
    sorted_keys = keys[sort_indices]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        sort_indices = sort_indices[np.argsort(sorted_keys, kind="stable")]
        sorted_keys = keys[sort_indices]
    is_first = np.append(True, sorted_keys[1:] != sorted_keys[:-1])
    inverse = np.empty(len(keys), np.int64)
    inverse[sort_indices] = np.cumsum(is_first) - 1
    return sorted_keys[is_first], inverse


class Ngrams:
    """The n-grams of a block of texts. ``keys[n]`` holds the key of the n-gram ending at each token, for n >= 1."""

    def __init__(self, words: EncodedWords, order: int):
        self.lengths = words.lengths + 1
        self.starts = words.offsets[:-1] + np.arange(len(self.lengths))
        # Words never contain spaces, so they cannot be confused with the start or end symbols.
        tokens = np.insert(
            words.vocabulary_keys()[words.codes],
            words.offsets[1:],
            hash_keys([b" end"])[0],
        )
        self.keys = {1: tokens}
        for size in range(2, order + 1):
            self.keys[size] = self.contexts(size) * KEY_MULTIPLIER + tokens

    def contexts(self, size: int) -> np.ndarray:
        """Return the context key (all but the last token) of each n-gram of ``size`` tokens."""
        if size == 1:
            return np.zeros_like(self.keys[1])
        return self.previous(self.keys[size - 1], start_context_key(size - 1))

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def per_token(self, values: np.ndarray) -> np.ndarray:
        """Repeat each text's value for each of its tokens."""
        return np.repeat(values, self.lengths)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values over each text."""
        return np.add.reduceat(values, self.starts)
