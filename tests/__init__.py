"""Test suite for the library. ``TEST_DATA_DIR`` points to the folder containing the sample tables."""

import pytest

pytest.register_assert_rewrite("tests.support")
