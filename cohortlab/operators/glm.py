"""Logistic and Poisson regression by Newton steps, each one a distributed sum.

A step needs the gradient and the information matrix at the present
coefficients. Tasks add them up over their rows, and a matrix of the model's
size reaches the Spark driver. Several outcomes are fitted in the same passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.clean import as_double
from cohortlab.functions.distributions import normal_two_sided
from cohortlab.operators.moments import added, matrix
from cohortlab.operators.quantiles import exact_quantiles, unpivot_columns
from cohortlab.session import reuse

MOST_STEPS = 60
CLOSE = 1e-11


@dataclass(frozen=True)
class Family:
    """How an outcome depends on the linear predictor ``eta``.

    ``start`` is the predictor of a mean, ``mean`` the reverse, ``variance``
    that of an outcome with this mean, and ``fit`` the log likelihood.
    """

    start: Callable[[float], float]
    mean: Callable[[np.ndarray], np.ndarray]
    variance: Callable[[np.ndarray], np.ndarray]
    fit: Callable[[np.ndarray, np.ndarray], np.ndarray]


LOGISTIC = Family(
    start=lambda m: np.log(m / (1 - m)),
    mean=lambda eta: np.exp(-np.logaddexp(0, -eta)),
    variance=lambda mu: mu * (1 - mu),
    fit=lambda y, eta: y * eta - np.logaddexp(0, eta),
)
POISSON = Family(
    start=np.log,
    mean=lambda eta: np.exp(np.minimum(eta, 500)),
    variance=lambda mu: mu,
    fit=lambda y, eta: y * eta - np.exp(np.minimum(eta, 500)),
)


@dataclass
class Design:
    """Rows with filled features, and how to standardise those that vary."""

    rows: DataFrame
    n: int
    features: list[str]
    means: np.ndarray
    sds: np.ndarray


def standard_design(df: DataFrame, features: Sequence[str], levels: str | None, keep: Sequence[str], prefix: str = "season_") -> Design:
    """Features of every row, with nulls filled by exact medians and ``levels`` as 0/1 columns.

    The alphabetically first level has no column. Features without values or
    with one value are dropped.
    """
    names = list(features)
    columns = [as_double(c).alias(c) for c in names]
    if levels:
        found = sorted(r[0] for r in df.where(F.col(levels).isNotNull()).select(levels).distinct().collect())
        names += [f"{prefix}{level}" for level in found[1:]]
        columns += [F.when(F.col(levels) == level, 1.0).otherwise(0.0).alias(f"{prefix}{level}") for level in found[1:]]
    rows = reuse(df.select(*keep, *columns))
    known = rows.agg(F.count("*").alias("n"), *[F.count(c).alias(c) for c in names]).first()
    holes = [c for c in names if 0 < known[c] < known["n"]]
    if holes:
        medians = exact_quantiles(unpivot_columns(rows, holes), "_v", [0.5], by=["column_name"])
        rows = rows.fillna({r["column_name"]: r["value"] for r in medians.collect()})
    names = [c for c in names if known[c]]
    measures = [m(c).alias(f"{k}_{i}") for i, c in enumerate(names) for k, m in (("mean", F.avg), ("sd", F.stddev_pop), ("low", F.min), ("high", F.max))]
    spread = rows.agg(F.count("*"), *measures).first()
    varied = [i for i in range(len(names)) if spread[f"low_{i}"] < spread[f"high_{i}"]]
    means, sds = (np.array([spread[f"{k}_{i}"] for i in varied], float) for k in ("mean", "sd"))
    return Design(rows, known["n"], [names[i] for i in varied], means, sds)


@dataclass
class Fit:
    """Coefficients per standard deviation, the intercept last, and their standard errors."""

    names: list[str]
    coefficients: np.ndarray
    errors: np.ndarray
    dispersion: float

    def rows(self, scaled: bool = False) -> list[tuple[str, float, float, float, float]]:
        """``feature, coefficient, std_error, ratio, p_value``; ``scaled`` widens the errors by the dispersion."""
        errors = self.errors * (np.sqrt(self.dispersion) if scaled else 1.0)
        with np.errstate(over="ignore"):
            ratios = np.exp(self.coefficients)
        tested = [normal_two_sided(abs(b / e)) if e > 0 else None for b, e in zip(self.coefficients, errors)]
        return [(c, float(b), float(e), float(r), p) for c, b, e, r, p in zip(self.names, self.coefficients, errors, ratios, tested)]


def fit(design: Design, outcomes: Sequence[str], family: Family) -> dict[str, Fit]:
    """The unpenalised maximum likelihood fit of each outcome.

    Outcomes have no nulls. One whose mean alone has no finite predictor, such
    as a flag that is always 1 or counts that are all 0, has no fit. Where features separate an outcome or repeat each
    other there is no single best fit: the steps end once the likelihood no
    longer grows, with finite coefficients.
    """
    means_of = design.rows.agg(*[F.avg(c).alias(c) for c in outcomes]).first()
    names = [*design.features, "intercept"]
    size, features = len(names), design.features
    means, sds = design.means, design.sds
    with np.errstate(divide="ignore"):
        starts = {c: family.start(np.float64(means_of[c])) for c in outcomes if means_of[c] is not None}
    left = {c: np.append(np.zeros(size - 1), start) for c, start in starts.items() if np.isfinite(start)}

    def at(now: dict[str, np.ndarray]) -> dict[str, tuple[float, float, np.ndarray, np.ndarray]]:
        def measure(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
            x = np.column_stack([(matrix(batch, features) - means) / sds, np.ones(batch.num_rows)])
            for outcome, b in now.items():
                y, eta = matrix(batch, [outcome])[:, 0], x @ b
                mu = family.mean(eta)
                weight = family.variance(mu)
                off = np.divide((y - mu) ** 2, weight, out=np.zeros(len(y)), where=weight > 0)
                yield outcome, np.concatenate([[family.fit(y, eta).sum(), off.sum()], x.T @ (y - mu), ((x * weight[:, None]).T @ x).ravel()])

        sums = added(design.rows.select(*now, *features), measure)
        return {c: (s[0], s[1], s[2 : 2 + size], s[2 + size :].reshape(size, size)) for c, s in sums.items()}

    found: dict[str, Fit] = {}
    best: dict[str, float] = {}
    step: dict[str, np.ndarray] = {}
    for _ in range(MOST_STEPS):
        if not left:
            break
        for c, (likelihood, off, gradient, information) in at(left).items():
            if c in best and not likelihood >= best[c] - 1e-9 * abs(best[c]):
                # The step went too far: take half of it.
                step[c] = step[c] / 2
                left[c] = left[c] - step[c]
                continue
            inverse = np.linalg.pinv(information, rcond=1e-12, hermitian=True)
            found[c] = Fit(names, left[c], np.sqrt(np.maximum(np.diag(inverse), 0)), off / max(1, design.n - size))
            if np.abs(gradient).max() <= CLOSE * design.n:
                del left[c]
                continue
            best[c], step[c] = likelihood, inverse @ gradient
            left[c] = left[c] + step[c]
    return found
