"""Tests for the text corpus operators. Set ``TOKENIZER_DIR`` to the directory containing the tokenizer files."""
