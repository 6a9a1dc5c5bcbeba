"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entrylens.llm.corpus import BYTE_BPE_FILE, read_table, tokenizer_path
from entrylens.llm.language_id import fit_language_identifier
from entrylens.llm.line_dedup import remove_duplicate_lines
from entrylens.llm.near_duplicates import remove_near_duplicates
from entrylens.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    build_packing_plan,
)
from entrylens.llm.quality import fit_quality_rules, passes_quality
from entrylens.runtime import build_session, own_scratch, materialise_result
from entrylens.sources.files import Location

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents that fail the fixed quality rules or those fitted on `labels`, such as null or empty texts."""
    return docs.filter(
        passes_quality(
            F.col("text"),
            fit_quality_rules(docs, read_table(spark, input_dir, "labels")),
        )
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Drop documents that are not mostly in one corpus language, including null texts and texts with no letters.

    Documents with a null `lang` are classified like any other. If every `lang` is null, there are no known languages
    and all documents are dropped.
    """
    return docs.filter(fit_language_identifier(docs).is_confident(F.col("text")))


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence. Drop documents left empty and recompute `n_chars`."""
    return remove_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, input_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and deduplicate identical rows."""
    return remove_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Build the plan for packing documents into 2,048-token sequences. Null text is treated as empty."""
    return build_packing_plan(docs, tokenizer_path(BYTE_BPE_FILE))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the position and checksum of each remaining chunk."""
    return _run_stages(spark, STAGES, input_dir)


def build_training_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean and pack the `documents` table like `run`, but return the tokens, one row per sequence."""
    chunks = tokenize_and_chunk(
        _run_stages(spark, STAGES[:-1], input_dir), tokenizer_path(BYTE_BPE_FILE)
    )
    return assemble_sequences(pack_chunks(chunks))


def main(argv: Sequence[str] | None = None) -> None:
    """Clean a corpus, and write its training sequences as Parquet."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--source",
        required=True,
        help="folder with documents.parquet and labels.parquet",
    )
    parser.add_argument("--target", required=True, help="new folder for the sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    if Location(spark, args.target).exists():
        parser.error(f"{args.target} exists already")
    with own_scratch(spark):
        build_training_sequences(spark, args.source).write.parquet(args.target)


def _run_stages(
    spark: SparkSession, stages: Sequence[Stage], input_dir: str
) -> DataFrame:
    """Run the stages in order, materialising each result in the shared directory."""
    docs = read_table(spark, input_dir, "documents")
    for name, stage_fn in stages:
        docs = materialise_result(
            spark, partial(stage_fn, spark, docs, input_dir), name
        )
    return docs


if __name__ == "__main__":
    main()
