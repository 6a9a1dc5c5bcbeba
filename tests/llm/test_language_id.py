import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from entrylens.llm.corpus import read_table
from entrylens.llm.gru import PADDING, ByteTagger
from entrylens.llm.language_id import fit_language_identifier
from entrylens.llm.queries import document_languages
from tests.checking import rows_of
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)

SYMBOLS = np.array([[1, 2], [3, 1], [1, PADDING], [2, PADDING]])
LABELS = np.array([2, 0])


def create_labelled_df(spark, rows):
    return with_clashing_columns(table(spark, rows, "lang string, text string"))


def predict_languages(spark, identifier, texts):
    df = documents(spark, enumerate(texts)).select(
        "doc_id", identifier.identify(F.col("text")).alias("found")
    )
    return [row[1:] for row in rows_of(df.select("doc_id", "found.*"))]


@pytest.fixture
def tagger():
    return ByteTagger(
        *(
            weights.astype(float)
            for weights in ByteTagger.untrained(3, 4, np.random.default_rng(12))
        )
    )


@pytest.fixture(scope="module")
def identifier(spark):
    doc_counts = {"aa": 300, "bb": 12, "cc": 12}
    rows = [
        (lang, generate_text(seed, 60, lang))
        for lang, count in doc_counts.items()
        for seed in range(count)
    ]
    return fit_language_identifier(
        create_labelled_df(spark, [*rows, (None, "text"), ("dd", None), ("ee", "12")]),
        60,
        updates=80,
    )


def test_backpropagation_through_time_matches_finite_differences(tagger):
    def compute_loss():
        return -np.log(
            tagger.probabilities(SYMBOLS)[:, LABELS, [0, 1]][SYMBOLS != PADDING]
        ).mean()

    gradients = tagger.gradients(SYMBOLS, LABELS)
    for weights, gradient in zip(tagger, gradients):
        for index in np.ndindex(*np.minimum(weights.shape, 4)):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            weights[index] -= 1e-7
    assert not gradients.inputs[:, :, PADDING].any()


def test_tagger_is_bidirectional_and_masks_padding(tagger):
    probs = tagger.probabilities(SYMBOLS)
    assert (
        probs[:2, :, 1] == pytest.approx(tagger.probabilities(SYMBOLS[:2])[:, :, 1])
        and not probs[2:, :, 1].any()
    )
    assert probs[0, :, 0] != pytest.approx(tagger.probabilities(SYMBOLS[:3])[0, :, 0])
    assert probs[-1, :, 0] != pytest.approx(tagger.probabilities(SYMBOLS[1:])[-1, :, 0])


def test_learns_minority_languages_and_scores_full_text(spark, identifier):
    mixed_text = generate_text(1, 3000, "aa") + " " + generate_text(2, 5000, "bb")
    *monolingual, (language, mixed_score) = predict_languages(
        spark,
        identifier,
        [*(generate_text(999, 30, lang) for lang in SYLLABLES), mixed_text],
    )
    assert (
        identifier.languages
        == ("aa", "bb", "cc")
        == tuple(lang for lang, score in monolingual if 0.9 < score <= 1)
    )
    assert (language, mixed_score) == (
        "bb",
        pytest.approx(
            1 - len(generate_text(1, 3000)) / len(mixed_text.encode()), abs=0.03
        ),
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, identifier):
    texts = [None, "", " \n", "12 + 3 = 15 😀", "я"]
    assert predict_languages(spark, identifier, texts)[:4] == [("und", 0.0)] * 4
    filtered_df = documents(spark, enumerate(texts)).filter(
        identifier.is_confident(F.col("text"), min_score=0)
    )
    assert rows_of(filtered_df, "text") == [("я",)]


def test_zero_or_one_language_requires_no_training(spark):
    empty_model, monolingual_model = (
        fit_language_identifier(create_labelled_df(spark, rows))
        for rows in ([], [("aa", "ka"), ("aa", "ka")])
    )
    assert (
        predict_languages(spark, empty_model, ["word"]) == [("und", 0.0)]
        and predict_languages(spark, empty_model, []) == []
    )
    assert predict_languages(spark, monolingual_model, ["word"]) == [
        ("aa", pytest.approx(1.0))
    ]


def test_query_is_accurate_on_holdout_set(spark, shop):
    result_df = document_languages(spark, shop.folder).join(
        read_table(spark, shop.folder, "documents"), "doc_id"
    )
    rows = rows_of(result_df, "doc_id", "held_out", "lang", "lang_pred")
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in rows
    )
    assert (
        np.mean(
            [
                language == predicted
                for _, held_out, language, predicted in rows
                if held_out
            ]
        )
        > 0.98
    )
