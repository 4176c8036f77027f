"""Model fitting and batch scoring with MLlib pipelines.

Preprocessing is frozen into a ``SQLTransformer`` statement (training means,
population standard deviations and category levels written in as literals), so
a fitted ``PipelineModel`` carries everything it needs: it can be saved, loaded
and applied to any rows with no extra pass over the training data.

Logistic regression maps the usual ``C``-weighted L2 objective
``C * sum(w_i * loss_i) + |beta|^2 / 2`` onto MLlib's ``regParam = 1 / (C * sum(w))``
with standardization off. Boosted classifiers are fitted by ``boosting`` and scored as
MLlib's GBT models, boosted regressions are MLlib's throughout; neither matches other
boosting libraries tree for tree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import features as FE
from .boosting import BoostedTrees

OWNERSHIP_SQL = r"upper(btrim(home_ownership, ' \t\n\u000b\u000c\r'))"


def _quote(v: str) -> str:
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _num(x: float) -> str:
    return repr(float(x))


@dataclass
class Design:
    """Frozen preprocessing: numeric columns (filled, optionally scaled) and indicators."""

    numeric: list[str]
    stats: dict
    categorical: dict[str, str]
    levels: dict[str, list[str]]
    scale: bool = True

    @property
    def output_columns(self) -> list[str]:
        cols = [f"x_{c}" for c in self.numeric]
        for f in self.categorical:
            cols += [f"x_{f}_{lvl}" for lvl in self.levels[f][1:]]
        return cols

    @property
    def feature_names(self) -> list[str]:
        names = list(self.numeric)
        for f in self.categorical:
            names += [f"{f}_{lvl}" for lvl in self.levels[f][1:]]
        return names

    def statement(self) -> str:
        parts = []
        for c in self.numeric:
            mean, sd = self.stats[c]
            mean = 0.0 if mean is None else float(mean)
            sd = 1.0 if not sd else float(sd)
            filled = f"coalesce(CAST({c} AS DOUBLE), {_num(mean)})"
            expr = f"({filled} - {_num(mean)}) / {_num(sd)}" if self.scale else filled
            parts.append(f"{expr} AS `x_{c}`")
        for f, src in self.categorical.items():
            for lvl in self.levels[f][1:]:
                parts.append(f"coalesce(CAST({src} = {_quote(lvl)} AS DOUBLE), 0.0) AS `x_{f}_{lvl}`")
        return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with the prepared columns added."""
        return SQLTransformer(statement=self.statement()).transform(df)


def fit_design(train: DataFrame, numeric: Sequence[str], categorical: dict[str, str] | None = None,
               scale: bool = True) -> Design:
    """Training means and population sds of ``numeric``; sorted levels of the categories.

    ``categorical`` maps a feature name to the SQL expression giving its level.
    """
    categorical = categorical or {}
    stats = FE.column_stats(train, list(numeric))
    levels = FE.category_levels(train, {k: F.expr(v) for k, v in categorical.items()}) if categorical else {}
    return Design(list(numeric), stats, dict(categorical), levels, scale)


def logistic_pipeline(design: Design, label_col: str, C: float, weight_sum: float,
                      weight_col: str | None = None, max_iter: int = 2000) -> Pipeline:
    """Preprocessing + L2 logistic regression equivalent to a C-weighted objective."""
    lr = LogisticRegression(featuresCol="features", labelCol=label_col, maxIter=max_iter,
                            regParam=1.0 / (C * weight_sum), elasticNetParam=0.0, standardization=False,
                            tol=1e-10, probabilityCol="probability")
    if weight_col:
        lr.setWeightCol(weight_col)
    return Pipeline(stages=[SQLTransformer(statement=design.statement()),
                            VectorAssembler(inputCols=design.output_columns, outputCol="features"), lr])


def gbt_classifier_pipeline(design: Design, label_col: str, trees: int, depth: int, step: float = 0.05,
                            subsample: float = 0.85, feature_fraction: float = 0.85, seed: int = 42,
                            weight_col: str | None = None, min_per_node: int = 1, max_bins: int = 64) -> Pipeline:
    categories = [len(design.levels[f]) - 1 for f in design.categorical if len(design.levels[f]) > 1]
    gbt = BoostedTrees(label_col, weight_col, categories, trees, depth, step, subsample, feature_fraction, seed,
                       min_per_node, max_bins)
    return Pipeline(stages=[SQLTransformer(statement=design.statement()),
                            VectorAssembler(inputCols=design.output_columns, outputCol="features"), gbt])


def gbt_regressor_pipeline(design: Design, label_col: str, trees: int, depth: int, step: float = 0.05,
                           subsample: float = 0.85, feature_fraction: float = 0.85, seed: int = 42,
                           max_bins: int = 64) -> Pipeline:
    gbt = GBTRegressor(featuresCol="features", labelCol=label_col, maxIter=trees, maxDepth=depth, stepSize=step,
                       subsamplingRate=subsample, featureSubsetStrategy=str(feature_fraction), seed=seed,
                       maxBins=max_bins, predictionCol="prediction")
    return Pipeline(stages=[SQLTransformer(statement=design.statement()),
                            VectorAssembler(inputCols=design.output_columns, outputCol="features"), gbt])


def positive_probability(model: PipelineModel, df: DataFrame, out_col: str = "pd") -> DataFrame:
    """``df`` with the model's probability of class 1 (no shuffle: a projection per row)."""
    scored = model.transform(df)
    return scored.withColumn(out_col, vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction",
        *[c for c in scored.columns if c.startswith("x_")])


def regression_prediction(model: PipelineModel, df: DataFrame, out_col: str) -> DataFrame:
    scored = model.transform(df)
    return scored.withColumnRenamed("prediction", out_col).drop(
        "features", *[c for c in scored.columns if c.startswith("x_")])


def linear_probability(intercept: float, coefficients: dict[str, float]):
    """pd = 1 / (1 + exp(-(a + sum b_f x_f))) as one column expression; NULL if any input is NULL."""
    logit = F.lit(float(intercept))
    for name, b in coefficients.items():
        logit = logit + F.lit(float(b)) * F.col(name).cast("double")
    return 1.0 / (1.0 + F.exp(-logit))


def importances(model: PipelineModel, names: Sequence[str]) -> list[tuple[str, float]]:
    """(feature name, importance) of a fitted tree ensemble, normalised to sum to 1."""
    imp = model.stages[-1].featureImportances.toArray()
    total = float(imp.sum()) or 1.0
    return [(n, float(v) / total) for n, v in zip(names, imp)]


def logistic_terms(model: PipelineModel, names: Sequence[str]) -> list[tuple[str, float]]:
    """[('intercept', a), (feature, b_f) ...] of a fitted logistic pipeline."""
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [(n, float(c)) for n, c in zip(names, lr.coefficients.toArray())]
