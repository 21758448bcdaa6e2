"""Operators that turn raw text into training data for language models.

All operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and handle edge cases consistently:

- Null text is treated as empty, and invalid UTF-8 bytes as replacement characters.
- Text is never truncated, regardless of length.
- Every input row produces one output row, including duplicates and rows with null or non-unique ids. Results
  used to filter documents include ``text_hash``, which distinguishes different texts with the same id.
- Columns that an operator does not use have no effect, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""
