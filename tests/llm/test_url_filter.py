import random
from collections import Counter, defaultdict
from math import log

import numpy as np
import pytest

from entrylens.llm.markov import fit_markov_model
from entrylens.llm.queries import URL_RULES, url_verdicts
from entrylens.llm.url_filter import (
    fit_url_classifier,
    classify_urls,
    label_urls_by_rules,
)
from tests.checking import rows_of
from tests.llm.corpora import generate_text, table, with_clashing_columns

TEXTS = [
    None,
    "",
    "abab",
    "abab",
    "é",
    *("".join(random.Random(seed).choices("abc", k=seed)) for seed in range(25)),
]


def pages(spark, rows):
    return with_clashing_columns(table(spark, rows, "page_id long, url string"))


def generate_url(seed, language):
    host, *path = generate_text(seed, 3, language).split()
    return f"https://{host}.example/{'/'.join(path)}"


def iter_char_contexts(text, order):
    characters = ["begin"] * order + list((text or "").encode()) + ["end"]
    for index in range(order, len(characters)):
        yield characters[index], [
            tuple(characters[index - length : index]) for length in range(order + 1)
        ]


@pytest.mark.parametrize("broadcast", [0, 25, 10_000])
def test_log_likelihoods_match_witten_bell_reference_for_any_broadcast_limit(
    spark, broadcast
):
    transition_counts = defaultdict(Counter)
    for character, contexts in (
        step for text in TEXTS for step in iter_char_contexts(text, 3)
    ):
        for context in contexts:
            transition_counts[context][character] += 1
    transition_counts = {
        context: counts
        for context, counts in transition_counts.items()
        if counts.total() >= 4
    }

    def witten_bell_probability(character, contexts):
        probability = 1 / 256
        for counts in filter(None, map(transition_counts.get, contexts)):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        return probability

    model = fit_markov_model(table(spark, zip(TEXTS), "text string"), 3, 4, broadcast)
    texts = [*TEXTS, "unseen", "ab" * 5000]
    expected = [
        np.mean(
            [
                log(witten_bell_probability(*step))
                for step in iter_char_contexts(text, 3)
            ]
        )
        for text in texts
    ]
    texts_df = table(spark, enumerate(texts), "id long, text string")
    actual = [
        score
        for _, score in rows_of(
            model.with_mean_log_likelihood(texts_df, texts_df.text, "score"),
            "id",
            "score",
        )
    ]
    assert len(model.common.keys) <= broadcast and actual == pytest.approx(expected)


def test_url_probabilities_are_unchanged_when_most_ngrams_are_not_broadcast(spark):
    rows = [
        (
            generate_url(seed, "bb" if seed % 2 else "aa"),
            "block" if seed % 2 else "allow",
        )
        for seed in range(200)
    ]
    train_df = table(spark, rows, "url string, verdict string")
    urls = [None, "", rows[0][0] * 10_000, *(url for url, _ in rows)]
    pages_df = pages(spark, [(None, rows[1][0]), (0, None), *enumerate(urls)])
    broadcast_rows, lookup_rows = (
        rows_of(
            classify_urls(pages_df, URL_RULES, classifier),
            "page_id",
            "verdict",
            "log_ratio",
            "block_probability",
        )
        for classifier in (
            fit_url_classifier(train_df),
            fit_url_classifier(train_df, 6, 3, 100),
        )
    )
    assert len(broadcast_rows) == len(urls) + 2 and lookup_rows == broadcast_rows


def test_classifier_generalises_to_unseen_urls_and_probabilities_reflect_label_noise(
    spark,
):
    rng = random.Random(14)
    examples = [(None, "block"), ("no verdict", None)]
    for seed in range(4000):
        should_block = seed % 4 == 0
        is_mislabelled = rng.random() < 0.1
        examples.append(
            (
                generate_url(seed, "bb" if should_block else "aa"),
                "block" if should_block ^ is_mislabelled else "allow",
            )
        )
    classifier = fit_url_classifier(
        table(spark, examples, "url string, verdict string")
    )
    held_out_df = pages(
        spark,
        [
            (seed, generate_url(seed, "bb" if seed % 2 else "aa"))
            for seed in range(5000, 5400)
        ],
    )
    ids, verdicts, probabilities = zip(
        *rows_of(
            classify_urls(held_out_df, [], classifier),
            "page_id",
            "verdict",
            "block_probability",
        )
    )
    assert (
        np.mean(
            [(verdict == "block") == seed % 2 for seed, verdict in zip(ids, verdicts)]
        )
        > 0.9
    )
    assert (
        0.05 < np.mean(probabilities[::2]) < 0.2
        and 0.7 < np.mean(probabilities[1::2]) < 0.95
    )


def test_classify_urls_applies_longest_matching_rule_and_parses_edge_case_urls(spark):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "https://A.Example.ORG/es/X?q=/#f": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "a\n://com/de/\n://org/": ("com", "/de/\n://org/", "com/de/", "block"),
        "://É.com/fr/"
        + "x" * 50_000: ("É.com", "/fr/" + "x" * 50_000, "com/fr/", "allow"),
    }
    untrained_classifier = fit_url_classifier(
        label_urls_by_rules(pages(spark, []), URL_RULES)
    )
    verdicts_df = classify_urls(
        pages(spark, [(0, None), *enumerate(cases)]), URL_RULES, untrained_classifier
    )
    actual = rows_of(verdicts_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == [cases[None], *cases.values()]
    assert classify_urls(pages(spark, []), URL_RULES, untrained_classifier).count() == 0


def test_url_verdicts_classifier_agrees_with_rule_labels(spark, shop):
    rows = rows_of(
        url_verdicts(spark, shop.folder), "rule", "verdict", "block_probability"
    )
    assert all(
        (verdict == "block") == (probability > 0.5)
        for rule, verdict, probability in rows
        if rule is None
    )
    assert (
        np.mean(
            [
                (verdict == "block") == (probability > 0.5)
                for rule, verdict, probability in rows
                if rule
            ]
        )
        > 0.9
    )
