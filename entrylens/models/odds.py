"""Conversion odds ratios for login, device, universe and intent, each controlling for the others."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entrylens.functions.aggregates import session_counts
from entrylens.sources.frames import create_small_df
from entrylens.sources.schemas import INTEGER, REAL, TEXT, build_schema

# Binary features over tracked sessions enriched with device: 1 if the condition is true, otherwise 0.
FEATURES = {
    "logged": "is_user_logged",
    "desktop": "device = 'desktop'",
    "tablet": "device = 'tablet'",
    "mobile_universe": "univers_affichage = 'mobile'",
    "terminal": "sous_univers = 'terminal'",
    "stated_intent": "states_intent",
}


def compute_odds_ratios(sessions: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Return each feature's odds ratio, plus the baseline odds as 'intercept'. Empty unless both outcomes occur.

    Fits a logistic regression with a ridge penalty on the features. The counts for the 2^6 binary feature
    combinations are sufficient statistics, so the fit is exact with one Spark pass instead of one per iteration.
    """
    flags = [
        F.expr(condition).eqNullSafe(True).alias(name)
        for name, condition in FEATURES.items()
    ]
    grouped_counts = np.array(
        sessions.groupBy(*flags).agg(*session_counts()).collect(), dtype=float
    ).reshape(-1, len(flags) + 2)
    design_matrix = np.column_stack(
        [grouped_counts[:, :-2], np.ones(len(grouped_counts))]
    )
    trials = grouped_counts[:, -2]
    successes = grouped_counts[:, -1]
    rows = []
    if 0 < successes.sum() < trials.sum():
        coefficients = _fit_logistic_regression(
            design_matrix, trials, successes, np.array([penalty] * len(flags) + [0.0])
        )
        sessions_per_feature = (trials @ design_matrix).astype(int)
        rows = list(
            zip(
                [*FEATURES, "intercept"],
                sessions_per_feature.tolist(),
                np.exp(coefficients).tolist(),
            )
        )
    return create_small_df(
        sessions.sparkSession,
        rows,
        build_schema(feature=TEXT, sessions=INTEGER, odds_ratio=REAL),
    )


def _fit_logistic_regression(
    design_matrix: np.ndarray,
    trials: np.ndarray,
    successes: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise the strictly convex loss with Newton's method, halving any step that would increase it."""

    def loss(coefficients: np.ndarray) -> float:
        logits = design_matrix @ coefficients
        return (
            trials @ np.logaddexp(0, logits)
            - successes @ logits
            + penalties @ coefficients**2 / 2
        )

    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(200):
        probabilities = np.exp(-np.logaddexp(0, -design_matrix @ coefficients))
        gradient = (
            design_matrix.T @ (trials * probabilities - successes)
            + penalties * coefficients
        )
        hessian = design_matrix.T * (
            trials * probabilities * (1 - probabilities)
        ) @ design_matrix + np.diag(penalties)
        step = np.linalg.solve(hessian, gradient)
        while loss(coefficients - step) > loss(coefficients) * (1 + 1e-12):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-10:
            break
    return coefficients
