"""Document-level text counts and ratios, computed using only built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from entrylens.llm.columns import WORD_PATTERN, let, non_blank_lines

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8


def text_counts(text: Column) -> Column:
    """Return a struct of counts for a text column, treating null as an empty string.

    - `n_words`, `n_distinct_words` and `word_chars` (total code points in words);
    - `n_symbols`, `n_letters`, `n_capitals` and `n_digits`;
    - `n_lines` (non-blank lines) and `n_dup_lines` (non-blank lines that duplicate an earlier line);
    - `n_repeat_words` (words covered by a repeated eight-word window, including its first occurrence).
    """
    text = F.coalesce(text.cast("string"), F.lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": F.size(lines),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_letters": F.length(F.regexp_replace(text, r"\P{L}+", "")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    words_and_lines = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        non_blank_lines(text).alias("lines"),
    )
    return let(
        words_and_lines, lambda parts: build_counts(parts["words"], parts["lines"])
    )


def text_features(counts: Column) -> dict[str, Column]:
    """Derive named features for quality rules from a `text_counts` struct. Ratios with a zero denominator are 0."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "n_words": counts["n_words"].cast("double"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "letter_share": ratio("n_letters", "word_chars"),
        "capital_share": ratio("n_capitals", "n_letters"),
        "digit_share": ratio("n_digits", "word_chars"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
    }


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count words in repeated windows, skipping the string sort in the common case where all window hashes differ."""
    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )

    def build_window(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, start, REPEAT_WINDOW), " ").alias("text"),
            start.alias("start"),
        )

    repeated_starts = let(
        F.sort_array(F.transform(starts, build_window)), _repeated_window_starts
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(
            F.size(F.array_distinct(hashes)) == F.size(words) - (REPEAT_WINDOW - 1), 0
        )
        .otherwise(let(repeated_starts, _count_covered_words))
    )


def _repeated_window_starts(windows: Column) -> Column:
    def is_repeated(window: Column, index: Column) -> Column:
        return window["text"].isin(
            F.get(windows, index - 1)["text"], F.get(windows, index + 1)["text"]
        )

    return F.sort_array(F.filter(windows, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, index: F.least(
            start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, count: acc + count)
