"""Beta regression: a model of shares between 0 and 1, such as loss severities.

A share follows a beta distribution with mean m = 1 / (1 + exp(-x b)) and precision phi, so its
parameters are m phi and (1 - m) phi. The fit maximises the likelihood over b and ln phi by Newton
steps. Every step sums the likelihood and its first and second derivatives over all rows: one job
whose result has the size of the inputs squared, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import collect_small, materialize
from .models import Design


def log_gamma_and_derivatives(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """ln Gamma(x) and its first two derivatives for x > 0, by Stirling's series above 10."""
    x = np.array(x, float)
    value, first, second = np.zeros_like(x), np.zeros_like(x), np.zeros_like(x)
    while (low := x < 10).any():
        value[low] -= np.log(x[low])
        first[low] -= 1 / x[low]
        second[low] += 1 / x[low] ** 2
        x[low] += 1
    r = 1 / x ** 2
    value += (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + (1 / 12 - r * (1 / 360 - r * (1 / 1260 - r / 1680))) / x
    first += np.log(x) - 0.5 / x - r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r * (1 / 240 - r / 132))))
    second += 1 / x + r / 2 + r / x * (1 / 6 - r * (1 / 30 - r * (1 / 42 - r * (1 / 30 - r * 5 / 66))))
    return value, first, second


def likelihood_sums(x: np.ndarray, y: np.ndarray, b: np.ndarray, log_phi: float) -> np.ndarray:
    """The log-likelihood, its gradient, and the observed and expected information, in one vector.

    The parameters are ``b`` and ln phi, in this order.
    """
    phi = np.exp(log_phi)
    m = np.clip(1 / (1 + np.exp(-(x @ b))), 1e-12, 1 - 1e-12)
    whole, whole1, whole2 = log_gamma_and_derivatives(np.array([phi]))
    up, up1, up2 = log_gamma_and_derivatives(m * phi)
    down, down1, down2 = log_gamma_and_derivatives((1 - m) * phi)
    value = whole - up - down + (m * phi - 1) * np.log(y) + ((1 - m) * phi - 1) * np.log1p(-y)
    slope = m * (1 - m)
    gap = np.log(y) - np.log1p(-y) - up1 + down1
    by_phi = m * gap + np.log1p(-y) - down1 + whole1
    design = np.column_stack([x, np.ones(len(y))])

    def information(gap: np.ndarray, by_phi: np.ndarray) -> np.ndarray:
        mean = (phi * slope) ** 2 * (up2 + down2) - phi * gap * slope * (1 - 2 * m)
        both = phi * slope * (phi * (m * up2 - (1 - m) * down2) - gap)
        spread = phi ** 2 * (m ** 2 * up2 + (1 - m) ** 2 * down2 - whole2) - phi * by_phi
        found = design.T @ (design * mean[:, None])
        found[-1, :-1] = found[:-1, -1] = x.T @ both
        found[-1, -1] = spread.sum()
        return found.ravel()

    gradient = np.append(x.T @ (phi * gap * slope), (phi * by_phi).sum())
    return np.concatenate([[value.sum()], gradient, information(gap, by_phi), information(0 * gap, 0 * by_phi)])


@dataclass
class BetaFit:
    """Coefficients and standard errors by design column; both start with the intercept."""

    columns: list[str]
    coefficients: list[float]
    errors: list[float | None]
    log_phi: float
    log_phi_error: float

    def mean(self) -> Column:
        """The predicted mean of a row that holds the design's columns."""
        total = F.lit(self.coefficients[0])
        for name, value in zip(self.columns, self.coefficients[1:]):
            total = total + F.lit(value) * F.col(f"`{name}`")
        return 1 / (1 + F.exp(-total))


def _total(rows: DataFrame, b: np.ndarray, log_phi: float) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """The sums of ``likelihood_sums`` over all rows of (x, y)."""
    k = len(b) + 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(1 + k + 2 * k * k)
        for batch in batches:
            if len(batch):
                found += likelihood_sums(np.stack(batch["x"].to_list()), batch["y"].to_numpy(), b, log_phi)
        yield pd.DataFrame({"place": np.arange(len(found)), "part": found})

    parts = rows.mapInPandas(run, "place int, part double").groupBy("place").agg(F.sum("part").alias("sum"))
    sums = np.zeros(1 + k + 2 * k * k)
    for row in collect_small(parts, len(sums)):
        sums[row["place"]] = row["sum"]
    observed, expected = sums[1 + k:].reshape(2, k, k)
    return sums[0], sums[1:1 + k], observed, expected


def fit_beta(rows: DataFrame, design: Design, share: Column, most_steps: int = 50, tolerance: float = 1e-10) -> BetaFit:
    """Maximum-likelihood fit of ``share``, strictly between 0 and 1, on the columns of ``design``.

    Columns that are constant over the rows have coefficient 0 and no standard error. Inputs that
    determine each other share their effect. Rows must exist, with at least two different shares.
    """
    prepared = design.transform(rows).select(share.alias("y"), *[f"`{c}`" for c in design.output_columns])
    ranges = prepared.agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("mean"), F.var_pop("y").alias("variance"),
                          *[(F.max(f"`{c}`") > F.min(f"`{c}`")).alias(c) for c in design.output_columns]).first()
    if not ranges["n"] or not ranges["variance"]:
        raise ValueError("a beta regression needs at least two different shares")
    used = [c for c in design.output_columns if ranges[c]]
    data = materialize(prepared.select(F.array(F.lit(1.0), *[F.col(f"`{c}`") for c in used]).alias("x"), "y"))

    mean, variance = ranges["mean"], ranges["variance"]
    at = np.zeros(len(used) + 2)
    at[0], at[-1] = np.log(mean / (1 - mean)), np.log(max(mean * (1 - mean) / variance - 1, 0.1))
    value, gradient, observed, expected = _total(data, at[:-1], at[-1])
    for _ in range(most_steps):
        # Far from the maximum the observed information may not be positive; the expected one is.
        curved = observed if np.linalg.eigvalsh(observed)[0] > 0 else expected
        step = np.linalg.lstsq(curved, gradient, rcond=None)[0]
        if gradient @ step < tolerance * ranges["n"] * 1e-3:
            break
        for _ in range(30):
            tried = _total(data, (at + step)[:-1], (at + step)[-1])
            if tried[0] >= value:
                break
            step = step / 2
        else:
            break
        at, (value, gradient, observed, expected) = at + step, tried
    errors = np.sqrt(np.maximum(np.diag(np.linalg.pinv(observed, hermitian=True)), 0))
    found = {c: (float(v), float(e)) for c, v, e in zip(used, at[1:-1], errors[1:-1])}
    own = [found.get(c, (0.0, None)) for c in design.output_columns]
    return BetaFit(design.output_columns, [float(at[0]), *[v for v, _ in own]], [float(errors[0]), *[e for _, e in own]],
                   float(at[-1]), float(errors[-1]))
