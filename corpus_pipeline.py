"""Convert raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes a session, the output of the previous stage, and the input table directory.
All stages except the last preserve the input columns, including any extra ones. Texts are never
truncated, and empty input produces empty output.

Run it as ``spark-submit corpus_pipeline.py TABLES OUTPUT``, with ``TOKENIZER_DIR`` set.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from sparkmine.llm.decontamination import find_benchmark_overlap
from sparkmine.llm.documents import (
    drop_documents,
    filter_and_deduplicate,
    materialize_with_cleanup,
)
from sparkmine.llm.quality_rules import classify_by_quality
from sparkmine.llm.queries import (
    SENTENCEPIECE_MODEL_FILE,
    load_table,
    resolve_tokenizer_path,
)
from sparkmine.llm.sentence_pieces import encode_pieces
from sparkmine.llm.simhash import simhash_groups
from sparkmine.llm.substring_dedup import remove_repeated_passages
from sparkmine.runtime import release
from sparkmine.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    Rows with the same id and text are either all kept or all dropped.
    """
    return drop_documents(docs, classify_by_quality(docs).filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping a single copy of the row with the smallest id.

    Texts without words form one group. A null id is kept only if its group has no non-null id.
    """
    return filter_and_deduplicate(docs, simhash_groups(docs), "representative")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages, update ``n_chars``, and drop documents that become blank.

    Rows with nothing to remove, such as those with null or empty text, are unchanged. If several rows tie for
    the smallest id containing a passage, as duplicate rows do, they all keep it.
    """
    is_modified = col("removed_bytes") > 0
    text = col("document.text")
    deduplicated_df = remove_repeated_passages(docs).filter(
        ~is_modified | text.rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        n_chars = when(is_modified, length(text)).otherwise(col("document.n_chars"))
        deduplicated_df = deduplicated_df.withColumn(
            "document", col("document").withField("n_chars", n_chars)
        )
    return deduplicated_df.select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a text window from the ``benchmark`` table.

    Null and empty texts are kept. Each row is checked independently, so duplicates are all kept or all dropped.
    """
    return drop_documents(
        docs,
        find_benchmark_overlap(docs, load_table(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row with SentencePiece, returning ``doc_id``, ``token_ids``, decoded ``text`` and ``n_tokens``.

    Null text is encoded as an empty string. Duplicate rows and rows that share an id are encoded separately.
    """
    encoded_df = encode_pieces(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE), decode=True
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet and releasing the previous one."""
    docs = load_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and encode documents."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
