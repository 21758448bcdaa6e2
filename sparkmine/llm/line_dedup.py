"""Drop the lines that many documents share, such as menus and footers, with built-in functions alone.

Only 128-bit hashes and positions are counted and joined. A text moves at most once, to meet the positions
of the lines that it loses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sparkmine.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    store,
    texts,
    sanitize_text,
    left_join_on_document_key,
)
from sparkmine.llm.expressions import ascii_lower, bind_once
from sparkmine.operators.joins import lookup_join
from sparkmine.runtime import release

_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_LINE_HASH_COLUMNS = ("hash_0", "hash_1")


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """The ``position`` and the hash of the key of every line that is long enough."""
    lines = texts(documents).select(
        *DOCUMENT_KEY_COLUMNS, posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = lines.withColumn("line", btrim("line", lit(_ASCII_WHITESPACE))).filter(
        length("line") >= min_length
    )
    halves = (
        xxhash64(lit(seed), "key").alias(name)
        for seed, name in enumerate(_LINE_HASH_COLUMNS)
    )
    return stripped.withColumn("key", ascii_lower(col("line"))).select(
        *DOCUMENT_KEY_COLUMNS, "position", *halves
    )


def _find_lines_to_drop(
    documents: DataFrame, min_documents: int, min_length: int, keep_last: bool
) -> DataFrame:
    """The sorted positions of the ``dropped_lines`` of the documents that lose any."""
    lines = store(_hash_lines(documents, min_length))
    holders = count_distinct(struct("doc_id")).alias("holders"), F.max("doc_id").alias(
        "last_holder"
    )
    common = store(
        lines.groupBy(*_LINE_HASH_COLUMNS)
        .agg(*holders)
        .filter(col("holders") >= min_documents)
    )
    dropped = lookup_join(lines, common, _LINE_HASH_COLUMNS, "inner")
    if keep_last:
        dropped = dropped.filter("doc_id IS DISTINCT FROM last_holder")
    found = store(
        dropped.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            sort_array(collect_set("position")).alias("dropped_lines")
        )
    )
    release(lines, common)
    return found


def _remove_lines(lines: Column, dropped: Column) -> Column:
    staying = array_except(sequence(lit(0), size(lines) - 1), dropped)
    return concat_ws("\n", transform(staying, lambda position: lines[position]))


def remove_common_lines(
    documents: DataFrame,
    min_documents: int = 5,
    min_length: int = 40,
    keep_last: bool = True,
) -> DataFrame:
    """Drop every line whose key has ``min_length`` code points and occurs in ``min_documents`` documents.

    Lines are the parts between line feeds, and a key is a line without the ASCII white space at its ends and
    with A to Z in lower case. With ``keep_last``, the largest ``doc_id`` that has a key keeps all its lines of it.

    Returns a row per row: the ``document`` with all its columns and the remaining lines as its ``text``, its
    ``n_lines`` before, and the positions of the ``dropped_lines``, from 0.

    A row that loses nothing keeps its text as it was, and a null or empty text is one empty line. Rows that share
    an id are one document, however often they or their lines repeat. So are those with a null id, which is the
    smallest. The work for a text is linear in its length. Other columns have no effect, whatever they are
    called, and an empty table gives an empty result.
    """
    found = _find_lines_to_drop(documents, min_documents, min_length, keep_last)
    rows = left_join_on_document_key(
        texts(documents, struct("*").alias("document")).drop("text"), found
    )
    text = col("document.text").cast("string")
    dropped = col("dropped_lines")
    lines = split(sanitize_text(text), "\n")
    remaining = when(dropped.isNull(), text).otherwise(
        bind_once(lines, lambda own: _remove_lines(own, dropped))
    )
    return rows.select(
        col("document").withField("text", remaining).alias("document"),
        size(lines).cast("bigint").alias("n_lines"),
        coalesce(dropped, array()).alias("dropped_lines"),
    )
