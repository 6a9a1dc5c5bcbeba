"""Line-level deduplication within and across documents, keeping the first occurrence of each run of lines."""

from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entrylens.llm.columns import WORD_PATTERN, document_key, non_blank_lines
from entrylens.llm.suffix_array import find_longest_previous_matches, build_suffix_array
from entrylens.llm.workers import apply_in_slices
from entrylens.operators.joins import SaltedGroups
from entrylens.operators.numbering import with_sort_id
from entrylens.runtime import materialise

# A single-word line within these length and occurrence limits may be a coincidental duplicate.
SHORT_WORD_MAX_CHARS = 15
SHORT_WORD_MAX_OCCURRENCES = 9

_WHITE_SPACE = " \t\n\v\f\r"
_RESULT_SCHEMA = "text string, removed_lines long, removed_runs array<struct<first_line: int, last_line: int>>"
_ARROW_RUN_TYPE = pa.struct({"first_line": pa.int32(), "last_line": pa.int32()})
_ARROW_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed_lines": pa.int64(),
        "removed_runs": pa.list_(_ARROW_RUN_TYPE),
    }
)


def dedupe_lines(
    documents: DataFrame,
    min_chars: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every maximal run of lines that also occurs earlier in the corpus, including short headers and footers.

    A duplicate run is kept only if it is a single short word that rarely occurs as a line (`SHORT_WORD_MAX_CHARS`,
    `SHORT_WORD_MAX_OCCURRENCES`), or if it has fewer than `min_chars` characters. The corpus is ordered by integer
    document id, then by line number. Lines are split on \\n and compared by a 128-bit fingerprint. Blank lines are
    ignored when matching runs and are removed only when they fall inside one.

    Returns each row's id, the remaining `text`, `removed_lines`, and `removed_runs` with the zero-based first and
    last line of each run; runs may overlap. Null and empty texts are unchanged. Rows with the same id and text are
    treated as one document and get the same result. Different texts with the same id are ordered by hash, and null
    ids sort last. Other columns are dropped.
    """
    deduped = _cut(
        documents.select(id_column, text_column), min_chars, id_column, text_column
    )
    return deduped.select(F.col("row")[id_column].alias(id_column), "result.*")


def remove_duplicate_lines(
    documents: DataFrame,
    min_chars: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate texts as in `dedupe_lines`, preserving all columns. Drop documents that lose all their words."""
    text = F.col("result.text")
    deduped = _cut(documents, min_chars, id_column, text_column)
    retained = deduped.filter(
        (F.col("result.removed_lines") == 0) | text.rlike(WORD_PATTERN)
    )
    return retained.select(
        F.col("row").withField(text_column, text).alias("row")
    ).select("row.*")


def _cut(
    documents: DataFrame, min_chars: int, id_column: str, text_column: str
) -> DataFrame:
    """Return each input `row` with the `result` of removing its duplicate runs."""
    keyed = documents.select(
        document_key(id_column, text_column).alias("document"),
        F.struct("*").alias("row"),
    )
    text = F.col("row")[text_column].cast("string")
    runs = _find_duplicate_runs(
        _find_candidate_spans(keyed.select("document", text.alias("text")), min_chars)
    )
    runs = materialise(
        runs.groupBy("document").agg(
            F.collect_list(F.array("start", "end")).alias("runs")
        ),
        "runs",
    )
    result = apply_in_slices(
        partial(_delete_runs, min_chars=min_chars), _RESULT_SCHEMA, text, F.col("runs")
    )
    # Wrap the result in explode so that a downstream filter cannot make Spark evaluate it twice.
    return keyed.join(runs, "document", "left").select(
        "row", F.explode(F.array(result)).alias("result")
    )


def _find_candidate_spans(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return the position (`place`) and line ids (`symbols`) of each span whose lines all occur more than once.

    A duplicate run cannot contain a unique line, so the suffix array only needs these spans. Single-word lines that
    may be coincidental duplicates get negative ids.
    """
    lines = texts.select(
        "document", F.posexplode(non_blank_lines(F.col("text"))).alias("number", "line")
    )
    fingerprint = F.struct(F.xxhash64("line"), F.xxhash64(F.lit(1), "line")).alias(
        "fingerprint"
    )
    n_chars = F.length("line")
    is_word = (
        (n_chars <= SHORT_WORD_MAX_CHARS)
        & (F.regexp_count("line", F.lit(WORD_PATTERN)) == 1)
    ).alias("is_word")
    lines = materialise(
        lines.select(
            "document", "number", fingerprint, n_chars.alias("chars"), is_word
        ).distinct(),
        "lines",
    )
    line_groups = SaltedGroups(lines, "fingerprint", "document", "number")
    duplicate_counts = line_groups.aggregate(F.count("*").alias("copies")).filter(
        F.col("copies") > 1
    )
    duplicates = line_groups.join(
        materialise(
            duplicate_counts.withColumn("line_id", F.monotonically_increasing_id()),
            "line-ids",
        )
    )
    is_coincidental = F.col("is_word") & (F.col("copies") <= SHORT_WORD_MAX_OCCURRENCES)
    duplicates = duplicates.withColumn(
        "line_id",
        F.when(is_coincidental, -1 - F.col("line_id")).otherwise(F.col("line_id")),
    )
    span_id = F.col("number") - F.row_number().over(
        Window.partitionBy("document").orderBy("number")
    )
    spans = duplicates.withColumn("stretch", span_id).groupBy("document", "stretch")
    spans = spans.agg(
        F.struct("document", F.min("number").alias("start")).alias("place"),
        F.sort_array(F.collect_list(F.struct("number", "line_id")))["line_id"].alias(
            "symbols"
        ),
        F.sum("chars").alias("chars"),
    )
    is_candidate = (F.col("chars") >= min_chars) & _is_significant_repeat(
        F.lit(0), F.size("symbols")
    )
    return materialise(
        spans.filter(is_candidate).select("place", "symbols"), "stretches"
    )


def _is_significant_repeat(offset: Column, end: Column) -> Column:
    """Return whether `symbols[offset:end]` is more than a single, possibly coincidental, short word."""
    return (end - offset > 1) | (F.col("symbols")[offset] >= 0)


def _find_duplicate_runs(spans: DataFrame) -> DataFrame:
    """Find the maximal runs that also occur earlier, as [`start`, `end`) ranges of a `document`'s non-blank lines.

    Identical spans enter the suffix array once, at their first occurrence; later occurrences are full duplicates.
    """
    distinct_spans = spans.groupBy("symbols").agg(F.min("place").alias("place"))
    sequences = materialise(
        with_sort_id(distinct_spans, "sequence", "place"), "sequences"
    )
    matches = find_longest_previous_matches(build_suffix_array(sequences))
    matches_by_end = matches.groupBy(
        "sequence", (F.col("offset") + F.col("length")).alias("end")
    )
    subspans = matches_by_end.agg(F.min("offset").alias("offset")).join(
        sequences, "sequence"
    )
    subspans = subspans.filter(
        _is_significant_repeat(F.col("offset"), F.col("end"))
    ).select("place", "offset", "end")
    full_spans = spans.join(sequences, "place", "left_anti").select(
        "place", F.lit(0), F.size("symbols")
    )
    start = F.col("place.start")
    return subspans.union(full_spans).select(
        "place.document",
        (start + F.col("offset")).alias("start"),
        (start + F.col("end")).alias("end"),
    )


def _delete_runs(texts: pa.Array, runs: pa.Array, min_chars: int) -> pa.StructArray:
    rows = zip(texts.to_pylist(), runs.to_pylist())
    return pa.array(
        [
            (
                _delete_runs_from_text(text, text_runs, min_chars)
                if text_runs
                else (text, 0, [])
            )
            for text, text_runs in rows
        ],
        _ARROW_RESULT_TYPE,
    )


def _delete_runs_from_text(
    text: str, runs: list[list[int]], min_chars: int
) -> tuple[str, int, list[tuple[int, int]]]:
    lines = text.split("\n")
    non_blank = [index for index, line in enumerate(lines) if line.strip(_WHITE_SPACE)]
    offsets = list(accumulate((len(lines[index]) for index in non_blank), initial=0))
    removed_runs = [
        (non_blank[start], non_blank[end - 1])
        for start, end in sorted(runs)
        if offsets[end] - offsets[start] >= min_chars
    ]
    retained_lines, cursor = [], 0
    for first_line, last_line in removed_runs:
        retained_lines += lines[cursor:first_line]
        cursor = last_line + 1
    retained_lines += lines[cursor:]
    return "\n".join(retained_lines), len(lines) - len(retained_lines), removed_runs
