"""A logistic regression model that combines a few scores into one.

It is fitted with Newton's method. Each iteration is a single aggregation, and a few iterations converge to
high precision, whereas a gradient method would need dozens of passes over the training data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duecast.functions.numbers import logistic
from duecast.functions.sql import double_array, quoted
from duecast.sources.metadata import collect_at_most, create_small_df
from duecast.sources.scratch import checkpoint_df

INTERCEPT = "intercept"
COEFFICIENT_SCHEMA = (
    "term string, coefficient double, n_examples bigint, converged boolean"
)

# Each iteration aggregates a product for every pair of terms, so this only scales to a few inputs.
MAX_INPUTS = 30
MAX_ITERATIONS = 100
STEP_TOLERANCE = 1e-7


def _margin_sql(terms: Sequence[str], coefficients: Sequence[float]) -> str:
    return " + ".join(
        f"{float(coefficient)!r}D * {term}"
        for term, coefficient in zip(terms, coefficients)
    )


@dataclass(frozen=True)
class Combiner:
    """A fitted logistic regression. `coefficients` holds the intercept followed by one weight per input."""

    inputs: tuple[str, ...]
    coefficients: tuple[float, ...]
    n_examples: int
    converged: bool

    @classmethod
    def from_frame(cls, coefficients_df: DataFrame) -> "Combiner":
        """Rebuild a combiner from the output of `to_frame`."""
        rows = {
            row.term: row
            for row in collect_at_most(coefficients_df, MAX_INPUTS + 1, "The combiner")
        }
        if INTERCEPT not in rows:
            raise ValueError("No combiner has been fitted")
        inputs = tuple(sorted(rows.keys() - {INTERCEPT}))
        coefficients = tuple(rows[term].coefficient for term in (INTERCEPT, *inputs))
        return cls(
            inputs, coefficients, rows[INTERCEPT].n_examples, rows[INTERCEPT].converged
        )

    def probability(self) -> Column:
        """The blended chance of label 1, from the input columns. A fit that didn't converge is refused."""
        if not self.converged:
            raise ValueError(
                f"The combiner didn't converge in {MAX_ITERATIONS} steps, so its weights can't be trusted"
            )
        return logistic(
            F.expr(_margin_sql(["1D", *map(quoted, self.inputs)], self.coefficients))
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients as a DataFrame with one row per term."""
        terms = zip((INTERCEPT, *self.inputs), self.coefficients)
        return create_small_df(
            spark,
            [(*term, self.n_examples, self.converged) for term in terms],
            COEFFICIENT_SCHEMA,
        )


def _loss_gradient_hessian(
    train_df: DataFrame, terms: Sequence[str], label: str, coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the total log loss, its gradient and its Hessian."""
    scored = train_df.withColumn(
        "_z", F.expr(_margin_sql(terms, coefficients))
    ).withColumn("_p", logistic(F.col("_z")))
    loss, gradient, hessian = scored.agg(
        F.expr(f"sum(greatest(_z, 0) + log1p(exp(-abs(_z))) - {label} * _z)"),
        double_array(f"sum((_p - {label}) * {term})" for term in terms),
        double_array(
            f"sum(_p * (1 - _p) * ({term_i} * {term_j}))"
            for term_i in terms
            for term_j in terms
        ),
    ).first()
    return loss, np.array(gradient), np.reshape(hessian, (len(terms), len(terms)))


def fit_combiner(
    train_df: DataFrame, inputs: Sequence[str], label: str, penalty: float = 1.0
) -> Combiner | None:
    """Minimise the total log loss plus `penalty / 2` times the squared weights. The intercept is not regularised.

    Inputs must not be null. Returns None unless both classes are present.
    """
    if len(inputs) > MAX_INPUTS:
        raise ValueError(
            f"A combiner takes at most {MAX_INPUTS} inputs, got {len(inputs)}"
        )
    train_df = checkpoint_df(train_df.select(*map(quoted, inputs), quoted(label)))
    label = quoted(label)
    n_examples, n_positive = train_df.agg(
        F.count("*"), F.expr(f"count_if({label} = 1)")
    ).first()
    if not 0 < n_positive < n_examples:
        return None

    terms = ["1D", *map(quoted, inputs)]
    ridge = np.diag([0.0, *[penalty] * len(inputs)])
    best = np.zeros(len(terms))
    best_loss = np.inf
    step = np.zeros(len(terms))
    for _ in range(MAX_ITERATIONS):
        candidate = best - step
        loss, gradient, hessian = _loss_gradient_hessian(
            train_df, terms, label, candidate
        )
        loss += candidate @ ridge @ candidate / 2
        if loss > best_loss * (1 + 1e-10):
            step /= 2
            continue
        best, best_loss = candidate, loss
        step = np.linalg.solve(hessian + ridge, gradient + ridge @ candidate)
        if np.abs(step).max() < STEP_TOLERANCE:
            return Combiner(
                tuple(inputs), tuple((best - step).tolist()), n_examples, converged=True
            )
    return Combiner(tuple(inputs), tuple(best.tolist()), n_examples, converged=False)
