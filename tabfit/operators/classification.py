"""Binary logistic regression and the encode-assemble-classify pipeline.

The fit is MLlib's ``GeneralizedLinearRegression`` with the binomial family
and logit link, solved by iteratively reweighted least squares: each
iteration is one distributed pass that aggregates a small weighted normal
system, and a well-posed fit converges in a handful of passes to the exact
unpenalised maximum-likelihood coefficients. The training rows are persisted
for the length of the fit and released afterwards.

A category whose training rows all carry one label has no finite coefficient.
At the likelihood's limit its rows are certain and say nothing about the
others, so they are left out of the iterations and answered directly. Where
numbers alone separate the labels, the fit stops at its last pass and warns.
"""

from __future__ import annotations

import re
import warnings
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabfit.operators.features import assembler, encoder_stages


def logistic_estimator(features_col: str = "features", label_col: str = "label", probability_col: str = "p1",
                       max_iter: int = 25, tol: float = 1e-10) -> GeneralizedLinearRegression:
    """Unpenalised binomial logistic regression with an intercept."""
    return GeneralizedLinearRegression(family="binomial", link="logit", featuresCol=features_col,
                                       labelCol=label_col, predictionCol=probability_col, regParam=0.0,
                                       fitIntercept=True, maxIter=max_iter, tol=tol)


@dataclass
class LogisticFit:
    """Coefficients of a fitted logistic model over named numeric columns.

    Standard errors, z values and p-values (intercept first) come from the
    information matrix of the final pass; a singular design has none. Without
    training rows there is no intercept, and no row has a probability.
    """

    columns: list[str]
    intercept: float | None
    coefficients: list[float]
    n: int
    converged: bool = True
    std_errors: list[float] | None = None
    z_values: list[float] | None = None
    p_values: list[float] | None = None

    def p1(self) -> Column:
        """P(label = 1) as a column expression: 1 / (1 + exp(-(b + w.x)))."""
        if self.intercept is None:
            return F.lit(None).cast("double")
        z = F.lit(float(self.intercept))
        for c, w in zip(self.columns, self.coefficients):
            z = z + F.lit(float(w)) * F.col(c).cast("double")
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def has_converged(model: GeneralizedLinearRegressionModel) -> bool:
    """Whether a freshly fitted model stopped before its last pass; warns if not."""
    done = model.summary.numIterations < model.getMaxIter()
    if not done:
        warnings.warn(f"the logistic fit has not converged in {model.getMaxIter()} passes; its numbers may separate the labels", stacklevel=3)
    return done


def _fit_persisted(estimator_or_pipeline, rows: DataFrame):
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator_or_pipeline.fit(rows)
    finally:
        rows.unpersist()


def fit_logistic(df: DataFrame, label: str, columns: list[str], max_iter: int = 25, tol: float = 1e-10,
                 errors: bool = False) -> LogisticFit:
    """Fit ``label`` (0/1) on numeric ``columns``; rows with a NULL are left out.

    Collinear columns share their effect: the probabilities are those of the
    design without the superfluous ones. ``errors`` asks for standard errors.
    """
    keep = F.col(label).isNotNull()
    for c in columns:
        keep = keep & F.col(c).isNotNull()
    rows = assembler(columns).transform(df.where(keep).select(F.col(label).cast("double").alias("label"), *columns))
    rows = rows.select("label", "features")
    if rows.isEmpty():
        return LogisticFit(list(columns), None, [], 0)
    model = _fit_persisted(logistic_estimator(max_iter=max_iter, tol=tol), rows)
    fit = LogisticFit(columns=list(columns), intercept=float(model.intercept), converged=has_converged(model),
                      coefficients=[float(v) for v in model.coefficients.toArray()], n=int(model.summary.numInstances))
    if errors:
        try:
            # MLlib lists the intercept's statistics last; they are reordered intercept first.
            found = [[float(v) for v in values] for values in (
                model.summary.coefficientStandardErrors, model.summary.tValues, model.summary.pValues)]
            fit.std_errors, fit.z_values, fit.p_values = (values[-1:] + values[:-1] for values in found)
        except PySparkException:
            pass  # a singular design has no information matrix to invert
    return fit


def classifier_pipeline(categorical: str, numeric: list[str], label: str = "label",
                        handle_invalid: str = "error", max_iter: int = 25, tol: float = 1e-10) -> Pipeline:
    """Index and one-hot code ``categorical``, assemble it with ``numeric``, classify."""
    stages, vec = encoder_stages(categorical, handle_invalid)
    return Pipeline(stages=[*stages, assembler([vec, *numeric]),
                            logistic_estimator(label_col=label, max_iter=max_iter, tol=tol)])


def fit_pipeline(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit every stage on the training rows only.

    The encoding stages are fitted first (a pass each); the final estimator
    then iterates over only its label and feature columns, persisted, so the
    encoders are not re-applied on every pass of the solver.
    """
    stages = pipeline.getStages()
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        prep = Pipeline(stages=_drop_empty_codes(stages[:-1], train)).fit(train)
        final, coded = stages[-1], prep.transform(train)
        label, answer = final.getLabelCol(), final.getPredictionCol()
        certain = _certain_categories(prep, coded, label)
        if certain:
            column, sides = certain
            final = final.copy()
            final.setPredictionCol(f"{answer}_of_mixed")
            mixed = coded.where(~F.col(column).isin([index for indices in sides.values() for index in indices]))
            if mixed.isEmpty():  # the category alone tells the label, so the coefficients don't matter
                final.setMaxIter(1)
            else:
                coded = mixed
        model = _fit_persisted(final, coded.select(label, final.getFeaturesCol()))
    finally:
        train.unpersist()
    if not certain:
        has_converged(model)
        return PipelineModel(stages=[*prep.stages, model])
    if model.getMaxIter() > 1:
        has_converged(model)
    cases = " ".join(f"WHEN `{column}` IN ({', '.join(map(str, indices))}) THEN {side}D" for side, indices in sides.items() if indices)
    answered = SQLTransformer(statement=f"SELECT *, CASE {cases} ELSE `{answer}_of_mixed` END AS `{answer}` FROM __THIS__")
    return PipelineModel(stages=[*prep.stages, model, answered])


def _certain_categories(prep: PipelineModel, coded: DataFrame, label: str) -> tuple[str, dict[float, list[float]]] | None:
    """The index column, and by label the categories all of whose rows carry it; None if every category has both labels."""
    column = next((s.getOutputCol() for s in prep.stages if isinstance(s, StringIndexerModel)), None)
    if column is None:
        return None
    pure = coded.groupBy(column).agg(F.min(label).alias("least"), F.max(label).alias("most")).where("least = most").collect()
    sides = {side: sorted(row[column] for row in pure if row.least == side) for side in (0.0, 1.0)}
    return (column, sides) if pure else None


def classifier_terms(model: PipelineModel) -> tuple[GeneralizedLinearRegressionModel, dict[int, float]]:
    """The fitted regression, and the label of each category (by index) that is certain of it."""
    glm = next(s for s in model.stages if isinstance(s, GeneralizedLinearRegressionModel))
    certain: dict[int, float] = {}
    if isinstance(model.stages[-1], SQLTransformer):
        for indices, side in re.findall(r"IN \(([^)]*)\) THEN ([0-9.]+)D", model.stages[-1].getStatement()):
            certain |= {int(float(index)): float(side) for index in indices.split(", ")}
    return glm, certain


def _drop_empty_codes(stages: list, train: DataFrame) -> list:
    """Fit each category indexer once and keep its fitted model as the stage.

    A category with a single value has a k-1 = 0 indicator code, which
    ``OneHotEncoder`` rejects; such an encoder is left out and its column is
    removed from the assembler's inputs. Other stages are kept as given.
    """
    out, dropped = [], set()
    for i, stage in enumerate(stages):
        if isinstance(stage, StringIndexer):
            stage = stage.fit(train)
            if len(stage.labels) < 2 and i + 1 < len(stages) and isinstance(stages[i + 1], OneHotEncoder):
                dropped.update(stages[i + 1].getOutputCols())
        elif isinstance(stage, OneHotEncoder) and set(stage.getOutputCols()) <= dropped:
            continue
        elif isinstance(stage, VectorAssembler) and dropped:
            stage = stage.copy().setInputCols([c for c in stage.getInputCols() if c not in dropped])
        out.append(stage)
    return out


def with_prediction(scored: DataFrame, probability_col: str = "p1", threshold: float = 0.5) -> DataFrame:
    """Add p0 and the 0/1 prediction (1.0 when P(1) > threshold)."""
    p1 = F.col(probability_col)
    return scored.withColumn("p0", F.lit(1.0) - p1).withColumn(
        "prediction", F.when(p1 > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0)))
