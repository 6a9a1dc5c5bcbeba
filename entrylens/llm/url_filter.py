"""URL filtering with allow/block rules, falling back to a Markov model classifier when no rule matches."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entrylens.llm.markov import MarkovModel, fit_markov_model
from entrylens.runtime import materialise

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_CALIBRATION_FOLDS = 5


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlClassifier:
    """Markov models of accepted and rejected URLs, with a logistic calibration of their log-likelihood ratio."""

    accepted: MarkovModel
    rejected: MarkovModel
    slope: float = 1.0
    intercept: float = 0.0

    def with_log_ratio(self, urls: DataFrame) -> DataFrame:
        """Add `log_ratio`, the rejected-to-accepted log-likelihood ratio of `url`, in nats per character."""
        for name, model in (
            ("as_accepted", self.accepted),
            ("as_rejected", self.rejected),
        ):
            urls = model.with_mean_log_likelihood(
                urls, _normalise_url(F.col("url")), name
            )
        log_ratio = F.col("as_rejected") - F.col("as_accepted")
        return urls.withColumn("log_ratio", log_ratio).drop(
            "as_accepted", "as_rejected"
        )

    def block_probability(self, log_ratio: Column) -> Column:
        return 1 / (1 + F.exp(-self.slope * log_ratio - self.intercept))


def fit_url_classifier(
    examples: DataFrame,
    order: int = 6,
    min_context_count: int = 3,
    max_broadcast_weights: int = 500_000,
) -> UrlClassifier:
    """Fit a classifier on the distinct (`url`, `verdict`) rows. See `fit_markov_model` for the parameters.

    URLs are split by hash into 80% for training and 20% for Platt scaling. Rows without a URL or a valid verdict are
    ignored. If either class is missing from the calibration set, every URL gets the same probability.
    """
    valid_df = examples.filter(
        F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    examples = materialise(
        valid_df.select("url", (F.col("verdict") == BLOCK).alias("blocked")).distinct(),
        "urls",
    )
    is_calibration = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0
    train_df = examples.filter(~is_calibration)
    normalised_url = _normalise_url(F.col("url"))
    accepted_model, rejected_model = (
        fit_markov_model(
            train_df.filter(class_filter).select(normalised_url),
            order,
            min_context_count,
            max_broadcast_weights,
        )
        for class_filter in (~F.col("blocked"), F.col("blocked"))
    )
    scored_df = UrlClassifier(accepted_model, rejected_model).with_log_ratio(
        examples.filter(is_calibration)
    )
    # Mean log-likelihoods are bounded, so rounding limits the number of groups collected to the driver.
    histogram = (
        scored_df.select(F.round("log_ratio", 3).alias("ratio"), "blocked")
        .groupBy("ratio", "blocked")
        .count()
    )
    histogram = histogram.collect()
    return UrlClassifier(
        accepted_model,
        rejected_model,
        *_fit_platt_scaling(*np.array(sorted(histogram), float).reshape(-1, 3).T),
    )


def label_urls_by_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url_column: str = "url"
) -> DataFrame:
    """Return (`url`, `verdict`) training examples for `fit_url_classifier` from the URLs that match a rule."""
    labelled_df = _with_matching_rule(
        pages.select(F.col(url_column).cast("string").alias("url")), rules
    )
    return labelled_df.select("url", "rule.verdict").dropna()


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier,
    max_probability: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, `host`, `path`, matching `rule` (or null), `verdict`, `log_ratio` and `block_probability`.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, a URL is blocked when
    its probability exceeds `max_probability`. URLs that are null or lack :// get an empty host and path and fall back
    to the classifier. Rows are classified independently, even with null or duplicate ids. Other columns are dropped.
    """
    urls = pages.select(
        F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url")
    )
    scored_df = _with_matching_rule(classifier.with_log_ratio(urls), rules)
    probability = classifier.block_probability(F.col("log_ratio"))
    verdict = F.coalesce(
        "rule.verdict", F.when(probability > max_probability, BLOCK).otherwise(ALLOW)
    )
    return scored_df.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        verdict.alias("verdict"),
        "log_ratio",
        probability.alias("block_probability"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalise_url(url: Column) -> Column:
    """Strip the URL scheme and lowercase ASCII letters."""
    return _ascii_lower(F.regexp_replace(url, "^[A-Za-z]*://", ""))


def _with_matching_rule(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    matching_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(str(rule))):
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        matching_rule = matching_rule.when(
            is_match,
            F.struct(
                F.lit(str(rule)).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
    return urls.withColumns({"host": _ascii_lower(host), "path": path}).withColumn(
        "rule", matching_rule
    )


def _fit_platt_scaling(
    log_ratios: np.ndarray, is_blocked: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by damped Newton steps. Platt's label smoothing keeps them finite for separable classes."""
    rejected_count = counts @ is_blocked
    accepted_count = counts @ (1 - is_blocked)
    params = np.array([0.0, np.log((rejected_count + 1) / (accepted_count + 1))])
    if rejected_count and accepted_count:
        targets = np.where(
            is_blocked,
            (rejected_count + 1) / (rejected_count + 2),
            1 / (accepted_count + 2),
        )
        design = np.column_stack([log_ratios, np.ones_like(log_ratios)])

        def loss(candidate: np.ndarray) -> float:
            return counts @ (
                np.logaddexp(0, design @ candidate) - targets * (design @ candidate)
            )

        for _ in range(50):
            probabilities = 0.5 + 0.5 * np.tanh(design @ params / 2)
            hessian = design.T * (counts * probabilities * (1 - probabilities)) @ design
            step = np.linalg.lstsq(
                hessian, design.T @ (counts * (probabilities - targets))
            )[0]
            params = min(
                (params - step / 2**halvings for halvings in range(20)), key=loss
            )
    return float(params[0]), float(params[1])
