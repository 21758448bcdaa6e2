import pytest
from pyspark.sql.functions import create_map, lit

from tests.llm.corpus import DOCUMENT_SCHEMA

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "text_hash document_key document key row tie words lines n_words features group kept distance fingerprint "
    "component block rows training deleted token_ids window candidates removed_spans payload original level "
    "line position dropped_lines hash_0 n form root near step turn_digest depth node"
).split()


@pytest.fixture
def cluttered(frame):
    """Build a DataFrame with many extra columns to exercise name collisions and non-orderable types."""
    extra_columns = {name: lit("extra") for name in COLLIDING_COLUMN_NAMES} | {
        "odd.name": create_map(lit(1), lit(2))
    }
    return lambda rows, schema=DOCUMENT_SCHEMA: frame(schema, rows).withColumns(
        extra_columns
    )
