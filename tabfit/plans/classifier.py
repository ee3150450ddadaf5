"""Jobs over ``char_stats_labelled``: encodings, the keyed 70/30 split, the
score-only logistic model and its evaluation, the full pipeline
(alignment one-hot, scores and total), and checks of the label."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabfit.functions import round_half_up, strip_outer_space
from tabfit.operators import classification, evaluation, features
from tabfit.operators.held_out import fit_without_each_fold, with_held_out_chance
from tabfit.operators.profile import describe_columns
from tabfit.session import table_root
from tabfit.sources.tables import read_table

SCORES = ["intelligence", "strength", "speed", "durability", "power", "combat"]
MODEL_NUMBERS = [*SCORES, "total"]
SPLIT_SEED = 42


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "char_stats_labelled")


# --- Encodings -------------------------------------------------------------------------------

def alignment_string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment values numbered from 0, most frequent first."""
    return features.category_index(_labelled(spark, data_dir), "alignment")


ALIGNMENT_STRING_INDEX_SQL = """
SELECT alignment, count(*) AS n, (row_number() OVER (ORDER BY count(*) DESC, alignment) - 1)::DOUBLE AS idx
FROM char_stats_labelled WHERE alignment IS NOT NULL GROUP BY alignment
"""


def alignment_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k-1 indicator code of each alignment value."""
    return features.one_hot_table(alignment_string_index(spark, data_dir), "alignment")


ALIGNMENT_ONE_HOT_SQL = f"""
WITH ix AS ({ALIGNMENT_STRING_INDEX_SQL}), k AS (SELECT count(*) AS k FROM ix)
SELECT alignment, CAST(p.position AS INTEGER) AS position, CAST(CASE WHEN p.position = idx THEN 1.0 ELSE 0.0 END AS DOUBLE) AS value
FROM ix, k, range(0, k.k - 1) p(position) WHERE k.k >= 2
"""


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vector per complete labelled row: alignment indicators (indices
    learnt over the whole table), six scores, then total."""
    table = _labelled(spark, data_dir)
    stages, vec = features.encoder_stages("alignment")
    indexer = stages[0].fit(table.where(F.col("alignment").isNotNull()))
    encoded = indexer.transform(table.where(features.non_null("alignment", *MODEL_NUMBERS)))
    codes = []
    if len(indexer.labels) > 1:  # a single alignment has no indicator
        encoded, codes = stages[1].fit(encoded).transform(encoded), [vec]
    assembled = features.assembler([*codes, *MODEL_NUMBERS]).transform(encoded)
    return assembled.select("name", F.col("validation").alias("label"),
                            vector_to_array("features").alias("features"))


ASSEMBLE_FEATURE_VECTORS_SQL = f"""
WITH ix AS ({ALIGNMENT_STRING_INDEX_SQL}), k AS (SELECT count(*) AS k FROM ix)
SELECT name, validation AS label,
       list_concat(CASE WHEN k.k >= 2 THEN list_transform(range(0, k.k - 1), lambda p: CASE WHEN p = ix.idx THEN 1.0
                   ELSE 0.0 END) ELSE [] END,
                   [{', '.join(f'{c}::DOUBLE' for c in MODEL_NUMBERS)}]) AS features
FROM char_stats_labelled JOIN ix USING (alignment), k
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in MODEL_NUMBERS)}
"""


# --- The keyed split --------------------------------------------------------------------------

def keyed_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled row on the train or test side by a hash of its name."""
    split = features.keyed_split(_labelled(spark, data_dir), "name", seed=SPLIT_SEED)
    return split.select("name", "alignment", "validation", "bucket", "side")


KEYED_TRAIN_TEST_SPLIT_SQL = """
SELECT name, alignment, validation,
       CAST(CAST(('0x' || substr(md5('42:' || name), 1, 8)) AS UBIGINT) % 100 AS INTEGER) AS bucket,
       CASE WHEN CAST(('0x' || substr(md5('42:' || name), 1, 8)) AS UBIGINT) % 100 >= 70 THEN 'test'
            ELSE 'train' END AS side
FROM char_stats_labelled
"""


def random_train_test_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Each labelled row on a side drawn at random, about 70/30, with no key."""
    return features.random_split(_labelled(spark, data_dir), 0.7, seed)


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.keyed_split(_labelled(spark, data_dir), "name", seed=SPLIT_SEED)


# --- The score-only model ----------------------------------------------------------------------

def score_model(spark: SparkSession, data_dir: str, errors: bool = False) -> classification.LogisticFit:
    """Logistic regression of validation on the six scores over the training side."""
    train = features.side(_split(spark, data_dir), "train")
    return classification.fit_logistic(train, "validation", SCORES, errors=errors)


def logistic_fit_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the score-only model, one row per term; none without training rows."""
    model = score_model(spark, data_dir)
    rows = [("intercept", model.intercept, model.n)] + [
        (c, w, model.n) for c, w in zip(model.columns, model.coefficients)] if model.n else []
    return spark.createDataFrame(rows, "term string, coefficient double, n bigint")


def logistic_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score-only model with the uncertainty of each coefficient: standard
    error, z value and two-sided p-value, from the information matrix. A
    singular design has NULL for them."""
    model = score_model(spark, data_dir, errors=True)
    terms = ["intercept", *model.columns]
    values = [model.intercept, *model.coefficients] if model.n else []
    unknown = [None] * len(terms)
    rows = [(t, float(v), se, z, p, model.n)
            for t, v, se, z, p in zip(terms, values, model.std_errors or unknown, model.z_values or unknown, model.p_values or unknown)]
    return spark.createDataFrame(rows, "term string, coefficient double, std_error double, z double, "
                                       "p_value double, n bigint")


def _score_test(spark: SparkSession, data_dir: str, model: classification.LogisticFit) -> DataFrame:
    test = features.side(_split(spark, data_dir), "test").where(features.non_null(*SCORES))
    scored = test.select("name", F.col("validation").alias("label"), model.p1().alias("p1"))
    scored = classification.with_prediction(scored)
    return scored.select("name", "label", "p0", "p1", "prediction")


def classifier_score_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(good) and the 0/1 prediction for every test row with six scores."""
    return _score_test(spark, data_dir, score_model(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion-matrix cells of the score-only model on the test rows."""
    return evaluation.confusion_matrix(classifier_score_test(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the score-only model on the test rows."""
    return evaluation.accuracy(confusion_matrix(spark, data_dir))


# --- The full pipeline: alignment one-hot, scores and total -----------------------------

def complete_labelled_rows(rows: DataFrame, label: str = "validation", categorical: str = "alignment",
                           numbers: list[str] | None = None) -> DataFrame:
    """Rows with a label, a category and every number present; label as a double."""
    numbers = numbers or MODEL_NUMBERS
    return rows.where(features.non_null(label, categorical, *numbers)).withColumn(
        "label", F.col(label).cast("double"))


def fit_alignment_pipeline(train: DataFrame, categorical: str = "alignment", numbers: list[str] | None = None):
    """Fit index, one-hot, assemble and classify on the training rows only.
    Unseen categories are skipped when the model scores new rows. With no
    training rows there is no model (None)."""
    if train.isEmpty():
        return None
    pipeline = classification.classifier_pipeline(categorical, numbers or MODEL_NUMBERS, handle_invalid="skip")
    return classification.fit_pipeline(pipeline, train)


def score_alignment_pipeline(model, rows: DataFrame) -> DataFrame:
    """Score rows with a fitted pipeline; without a model every category is
    unseen, so no row is scored."""
    if model is None:
        return classification.with_prediction(rows.where(F.lit(False)).withColumn("p1", F.lit(None).cast("double")))
    return classification.with_prediction(model.transform(rows))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full classifier on held-out rows: confusion counts and accuracy."""
    rows = complete_labelled_rows(_split(spark, data_dir))
    model = fit_alignment_pipeline(features.side(rows, "train"))
    scored = score_alignment_pipeline(model, features.side(rows, "test"))
    matrix = evaluation.confusion_matrix(scored)
    pct = F.try_divide(F.col("tp") + F.col("tn"), F.col("total")) * 100
    return matrix.select("tp", "tn", "fp", "fn", "total",
                         F.when(F.col("total") > 0, round_half_up(pct)).alias("accuracy_pct"))


def alignment_prediction_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, both probabilities and prediction of the full classifier for every
    complete test row whose alignment the training rows hold."""
    rows = _split(spark, data_dir).where(features.non_null("alignment", *MODEL_NUMBERS))
    model = fit_alignment_pipeline(complete_labelled_rows(features.side(rows, "train")))
    scored = score_alignment_pipeline(model, features.side(rows, "test"))
    return scored.select("name", "alignment", F.col("validation").alias("label"), "p0", "p1", "prediction")


def classifier_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted pipeline as a table: the learnt vocabulary with its indices,
    every coefficient (intercept, one per indicator, one per number), the
    alignments that all training rows give one label ('certain'), and whether
    the fit has converged (1) or not (0)."""
    rows = complete_labelled_rows(_split(spark, data_dir))
    model = fit_alignment_pipeline(features.side(rows, "train"))
    if model is None:
        return spark.createDataFrame([], "component string, term string, value double")
    indexer, (glm, certain) = model.stages[0], classification.classifier_terms(model)
    labels = list(indexer.labels)
    out = [("vocabulary", v, float(i)) for i, v in enumerate(labels)]
    out.append(("coefficient", "intercept", float(glm.intercept)))
    terms = [f"alignment={v}" for v in labels[:-1]] + MODEL_NUMBERS
    out += [("coefficient", t, float(w)) for i, (t, w) in enumerate(zip(terms, glm.coefficients.toArray()))
            if i >= len(labels) - 1 or i not in certain]
    out += [("certain", f"alignment={labels[i]}", side) for i, side in sorted(certain.items())]
    out.append(("fit", "converged", float(glm.summary.numIterations < glm.getMaxIter() or len(certain) == len(labels))))
    return spark.createDataFrame(out, "component string, term string, value double")


# --- Characters of unknown alignment --------------------------------------------------------

def has_known_alignment() -> Column:
    """Neither null nor, without outer white space, the placeholder '-'."""
    return F.coalesce(strip_outer_space("alignment") != "-", F.lit(False))


def fit_goodness(labelled: DataFrame) -> PipelineModel | None:
    """Logistic regression of validation on the six scores, over rows of known alignment; None without any.

    Rows of unknown alignment carry the label 0 without being bad, so they teach nothing.
    """
    rows = labelled.where(has_known_alignment() & F.col("validation").isin(0, 1) & features.non_null(*SCORES))
    rows = rows.select(F.col("validation").cast("double").alias("label"), *SCORES)
    if rows.isEmpty():
        return None
    steps = [features.assembler(SCORES).setHandleInvalid("keep"), classification.logistic_estimator()]
    return classification.fit_pipeline(Pipeline(stages=steps), rows)


def with_goodness(rows: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``p_good`` and ``predicted`` (good or bad); both null where a score is, or without a model."""
    if model is None:
        return rows.withColumns({"p_good": F.lit(None).cast("double"), "predicted": F.lit(None).cast("string")})
    scored = model.transform(rows).withColumn("p_good", F.when(features.non_null(*SCORES), F.col("p1")))
    predicted = F.when(F.col("p_good") > 0.5, "good").when(F.col("p_good").isNotNull(), "bad")
    return scored.withColumn("predicted", predicted).select(*rows.columns, "p_good", "predicted")


def unknown_alignment_prediction(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Whether characters of unknown alignment are good or bad, by a model that labelled characters taught.

    The model is saved at ``path`` (a new folder if None), and the one read back from there answers.
    """
    path = path or f"{table_root(spark)}/tabfit/goodness/{uuid.uuid4().hex}"
    model = fit_goodness(_labelled(spark, data_dir))
    if model is not None:
        model.write().save(path)
        model = PipelineModel.load(path)
    unknown = read_table(spark, data_dir, "char_stats").where(~has_known_alignment())
    return with_goodness(unknown.select("name", "alignment", *SCORES), model)


# --- Cross-validation ---------------------------------------------------------------------------

#: Log-odds are compared to so many decimals, and cut off where a probability is as good as certain.
ODDS_DECIMALS, ODDS_LIMIT = 3, 40


def ranking_quality(scored: DataFrame, by: list[str], label: str = "label", probability: str = "p1") -> DataFrame:
    """AUC by group: the chance that a row labelled 1 has a higher probability than one labelled 0, ties counting half.

    Rows are counted by rounded log-odds first, so a group is at most 80,001
    rows when its ranks are added up, however many rows it had. Null if a label
    is missing.
    """
    p = F.col(probability)
    odds = F.when(p >= 1, ODDS_LIMIT).when(p <= 0, -ODDS_LIMIT).otherwise(F.ln(p) - F.ln(1 - p))
    odds = F.round(F.greatest(F.lit(-ODDS_LIMIT), F.least(F.lit(ODDS_LIMIT), odds)), ODDS_DECIMALS)
    counts = scored.groupBy(*by, odds.alias("odds")).agg(F.count_if(F.col(label) == 1).alias("ones"), F.count_if(F.col(label) == 0).alias("zeros"))
    below = F.coalesce(F.sum("zeros").over(Window.partitionBy(*by).orderBy("odds").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    won = counts.withColumn("won", F.col("ones").cast("double") * (below + F.col("zeros") / 2))
    pairs = F.sum("ones").cast("double") * F.sum("zeros")
    return won.groupBy(*by).agg(F.try_divide(F.sum("won"), pairs).alias("auc"))


def alignment_cross_validation(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """How well unseen characters are classified with their alignment, scores and total ('full'), and by their scores alone.

    Rows of one name share a fold. Each fold is scored by models of the other
    folds, all fitted in the same passes over the rows; rows whose alignment
    none of those folds holds are left out for both.
    """
    rows = complete_labelled_rows(_split(spark, data_dir).where(F.col("validation").isin(0, 1)))
    rows = rows.select("label", "alignment", *MODEL_NUMBERS, (F.col("bucket") % folds).alias("fold")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scored = rows
        for model, numbers, category in (("full", MODEL_NUMBERS, "alignment"), ("scores", SCORES, None)):
            fits = fit_without_each_fold(rows, "label", numbers, "fold", category)
            scored = with_held_out_chance(scored, fits, numbers, model)
        chances = [F.struct(F.lit(model).alias("model"), F.col(model).alias("p1")) for model in ("full", "scores")]
        scored = scored.select("fold", "label", F.inline(F.array(*chances)))
        hit = (F.col("label") == 1) == (F.col("p1") > 0.5)
        ones = F.avg("label")
        shares = scored.groupBy("model", "fold").agg(F.count("*").alias("test_rows"), F.avg(hit.cast("double")).alias("accuracy"), F.greatest(ones, 1 - ones).alias("baseline"))
        out = shares.join(ranking_quality(scored, ["model", "fold"]), ["model", "fold"]).select("model", F.col("fold").cast("int").alias("fold"), "test_rows", "accuracy", "baseline", "auc")
        return spark.createDataFrame(out.collect(), CROSS_VALIDATION)  # two rows a fold
    finally:
        rows.unpersist()


CROSS_VALIDATION = "model string, fold int, test_rows bigint, accuracy double, baseline double, auc double"


def classifier_unseen_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment values present among test rows but absent from training rows."""
    split = _split(spark, data_dir)
    per_value = split.groupBy("alignment").agg(
        F.count_if(F.col("side") == "test").alias("test_rows"),
        F.count_if(F.col("side") == "train").alias("train_rows"))
    return per_value.where((F.col("train_rows") == 0) & (F.col("test_rows") > 0)).select("alignment", "test_rows")


CLASSIFIER_UNSEEN_CATEGORY_SQL = f"""
WITH s AS ({KEYED_TRAIN_TEST_SPLIT_SQL})
SELECT alignment, count(*) FILTER (WHERE side = 'test') AS test_rows FROM s GROUP BY alignment
HAVING count(*) FILTER (WHERE side = 'train') = 0 AND count(*) FILTER (WHERE side = 'test') > 0
"""


# --- Label checks and profile --------------------------------------------------------------

def label_alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each (alignment, validation) pair agrees with the rule good = 1,
    bad / neutral / '-' = 0."""
    form = F.lower(strip_outer_space("alignment"))
    expected = (F.when(form == "good", F.lit(1))
                .when(form.isin("bad", "neutral", "-"), F.lit(0)))
    counts = _labelled(spark, data_dir).groupBy("alignment", "validation").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("alignment", "validation", "n", expected.alias("expected"),
                         (F.col("validation") == F.col("expected")).alias("agrees"))


LABEL_ALIGNMENT_CHECK_SQL = """
WITH c AS (SELECT alignment, validation, count(*) AS n FROM char_stats_labelled GROUP BY alignment, validation),
e AS (SELECT *, CASE WHEN lower(regexp_replace(alignment, '^\\s+|\\s+$', '', 'g')) = 'good' THEN 1
                     WHEN lower(regexp_replace(alignment, '^\\s+|\\s+$', '', 'g')) IN ('bad', 'neutral', '-') THEN 0
                END::INTEGER AS expected FROM c)
SELECT alignment, validation, n, expected, validation = expected AS agrees FROM e
"""


def profile_labelled_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the classifier's nine columns, validation shown as label."""
    return describe_columns(_labelled(spark, data_dir), ["alignment", "validation", *MODEL_NUMBERS],
                            names={"validation": "label"})


def _labelled_profile_sql() -> str:
    from tabfit.plans.info import _profile_sql
    numeric = [("label", "validation", "int")] + [(c, c, "int") for c in MODEL_NUMBERS]
    text = _profile_sql("char_stats_labelled", [], ["alignment"])
    nums = _profile_sql("char_stats_labelled", numeric, [])
    return text + "\nUNION ALL\n" + nums


PROFILE_LABELLED_COLUMNS_SQL = _labelled_profile_sql()
