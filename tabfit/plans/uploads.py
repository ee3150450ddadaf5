"""Jobs over ``upload_lines``: the three whole jobs (publisher questions,
regression, classifier) run on the raw uploaded CSV files (read, profile, answer / fit / classify), the readers
behind them, the quarantine of unreadable lines, a per-file manifest and
the merge of info uploads into a current table."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabfit.functions import round_half_up
from tabfit.operators import evaluation, features, merge, regression, relational
from tabfit.operators.profile import describe_columns, numeric_profile
from tabfit.plans.classifier import complete_labelled_rows, fit_alignment_pipeline, score_alignment_pipeline
from tabfit.session import table_root
from tabfit.sources import uploads
from tabfit.sources.csv_files import sql_over_view
from tabfit.sources.tables import read_table

PUBLISHER = "Meridian Comics"
STAT_SCORES = ["Intelligence", "Strength", "Speed", "Durability", "Power", "Combat"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_lines")


# --- Readers ------------------------------------------------------------------------------------

def info_csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """All current info files as a typed table, types inferred, columns bound by header."""
    return uploads.scan_by_header(_lines(spark, data_dir), "info")


def stats_csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """All current stats files as a typed table; reordered files land in the right columns."""
    return uploads.scan_by_header(_lines(spark, data_dir), "stats")


def labelled_csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled files with the declared ten-column schema bound by position."""
    return uploads.scan_by_position(_lines(spark, data_dir))


def labelled_csv_scan_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled files with the declared schema; wrong headers and field counts give no rows."""
    return uploads.scan_by_position(_lines(spark, data_dir), strict=True)


def upload_quarantine(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every line of the current files that cannot become a row, with the reason, written as a table of its own."""
    path = path or f"{table_root(spark)}/tabfit/quarantine/{uuid.uuid4().hex}"
    return write_table(uploads.quarantine(_lines(spark, data_dir)), path)


def upload_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per current file: kind, arrival, lateness, lines read and rejected."""
    return uploads.manifest(_lines(spark, data_dir))


# --- The current character table -----------------------------------------------------------------

INFO_ORDER = ["uploaded_at", "file_name", "line_no"]


INFO_TYPES = {"ID": "bigint", "Height": "double", "Weight": "double"}


def info_updates(lines: DataFrame) -> DataFrame:
    """Info lines of every upload (not only the latest per file), typed and bound by header."""
    return uploads.scan_by_header(lines, "info", types=INFO_TYPES, latest_only=False, keep_uploaded_at=True)


def current_info(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge parsed info lines into a current table: per ID, the line with the
    greatest (uploaded_at, file_name, line_no) wins."""
    merged = merge.merge_latest(current, updates, "ID", INFO_ORDER, [*uploads.INFO_COLUMNS[1:], "file_name",
                                                                     "uploaded_at"])
    return merged.select(*uploads.INFO_COLUMNS, "file_name", "uploaded_at")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the table read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


#: The current table is kept in so many parts by a hash of the ID, so that an upsert rewrites only those it changes.
TABLE_PARTS = 16
STORED_INFO = ", ".join([*(f"{c} {INFO_TYPES.get(c, 'string')}" for c in uploads.INFO_COLUMNS),
                         "uploaded_at timestamp, file_name string, line_no int, part int, version int"])


def stored_info(spark: SparkSession, path: str) -> DataFrame:
    """The current character table at ``path``: the newest version of each of its parts."""
    # Without any ID no file tells the schema, so it is named.
    table = spark.read.schema(STORED_INFO).parquet(path)
    newest = table.groupBy("part").agg(F.max("version").alias("version"))
    return table.join(F.broadcast(newest), ["part", "version"])  # a row for each part


def upsert_info(spark: SparkSession, path: str, lines: DataFrame, first: bool = False) -> DataFrame:
    """Merge the info lines of new uploads into the current table at ``path`` and return it.

    With ``first`` the table is begun. An ID keeps its newest line, whatever
    order uploads come in. Only parts that hold an ID whose row changes get a
    new version; without any change nothing is written.
    """
    part = F.pmod(F.xxhash64(F.col("ID").cast("bigint")), F.lit(TABLE_PARTS)).cast("int")
    updates = merge.latest_per_key(info_updates(lines), "ID", INFO_ORDER, uploads.INFO_COLUMNS[1:]).withColumn("part", part)
    values = [*uploads.INFO_COLUMNS, *INFO_ORDER]
    if first:
        updates.withColumn("version", F.lit(1)).repartition("part").write.partitionBy("part", "version").parquet(path)
        return stored_info(spark, path)
    updates = updates.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        current = stored_info(spark, path)
        old = current.select("ID", F.struct(*INFO_ORDER).alias("old"))
        newer = updates.join(old, "ID", "left").where(F.col("old").isNull() | (F.struct(*INFO_ORDER) > F.col("old")))
        parts = [r.part for r in newer.select("part").distinct().collect()]
        if parts:
            version = current.agg(F.max("version")).first()[0] or 0
            touched = F.col("part").isin(parts)
            merged = merge.merge_latest(current.where(touched).select(*values), updates.where(touched).select(*values),
                                        "ID", INFO_ORDER, uploads.INFO_COLUMNS[1:])
            (merged.withColumns({"part": part, "version": F.lit(version + 1)}).repartition("part")
             .write.mode("append").partitionBy("part", "version").parquet(path))
    finally:
        updates.unpersist()
    return stored_info(spark, path)


def info_upload_upsert(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The current character table from all info uploads, begun at ``path`` (a new folder if None) and read back."""
    path = path or f"{table_root(spark)}/tabfit/info_current/{uuid.uuid4().hex}"
    return upsert_info(spark, path, _lines(spark, data_dir), first=True).select(*uploads.INFO_COLUMNS, "file_name", "uploaded_at")


def info_versions(updates: DataFrame) -> DataFrame:
    """Every version of each ID's values, with the period in which it was current.

    ``updates`` are the rows of ``info_updates``. At each upload time an ID has
    the state that its line with the greatest (file_name, line_no) gives. States
    in a row that agree in all values are one version. Rows without an ID are
    left out. States are found by a map-side combined maximum first, so what
    meets in one task for an ID is at most one state per upload time.
    """
    values = uploads.INFO_COLUMNS[1:]
    states = updates.where(F.col("ID").isNotNull()).groupBy("ID", "uploaded_at").agg(
        F.max(F.struct("file_name", "line_no", *values)).alias("line"))
    state = F.struct(*[F.col(f"line.{c}") for c in values])
    by_time = Window.partitionBy("ID").orderBy("uploaded_at")
    before = F.lag(state).over(by_time)
    begun = states.withColumn("is_new", ~state.eqNullSafe(before) | (F.row_number().over(by_time) == 1)).where("is_new")
    return begun.select("ID", F.row_number().over(by_time).alias("version"), *[F.col(f"line.{c}") for c in values],
                        F.col("uploaded_at").alias("valid_from"), F.lead("uploaded_at").over(by_time).alias("valid_to"))


def info_upload_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The full history of every character from the info uploads, written as a table at ``path`` (a new folder if None) and read back."""
    path = path or f"{table_root(spark)}/tabfit/info_history/{uuid.uuid4().hex}"
    return write_table(info_versions(info_updates(_lines(spark, data_dir))), path)


STATS_VALUES = ["Alignment", *STAT_SCORES, "Total"]


def changed_stats_rows(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Uploaded stats rows that no row of the cleaned ``table`` with the same name equals, and in what they differ.

    ``table`` is reduced to its distinct versions of each name, and those to one
    row per name: how often each value occurs in it, not in which rows. A row is
    compared with the versions by one join on name and all values, nulls equal.
    """
    names = [c.lower() for c in STATS_VALUES]
    versions = table.where("name is not null").select("name", *names).distinct()
    known = versions.groupBy("name").agg(F.count("*").alias("table_versions"), F.first(F.struct(*names)).alias("only"),
                                         *[F.collect_set(F.struct(n)).alias(f"known_{n}") for n in names])
    same = [rows["Name"] == versions["name"], *[rows[c].eqNullSafe(versions[n]) for c, n in zip(STATS_VALUES, names)]]
    differing = rows.join(versions, same, "left_anti").join(known.withColumnRenamed("name", "known_name"), F.col("Name") == F.col("known_name"))

    def is_new(column: str, name: str) -> Column:
        return ~F.exists(f"known_{name}", lambda v: v[name].eqNullSafe(F.col(column)))
    changed = F.array_compact(F.array(*[F.when(is_new(c, n), F.lit(n)) for c, n in zip(STATS_VALUES, names)]))
    return differing.select("file_name", "line_no", "Name", *STATS_VALUES, "table_versions", changed.alias("changed"),
                            F.when(F.col("table_versions") == 1, F.col("only")).alias("table_row"))


def stats_upload_scan_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the uploaded stats files that differ from the stats table's rows of the same name."""
    types = {c: "int" for c in [*STAT_SCORES, "Total"]}
    rows = uploads.scan_by_header(_lines(spark, data_dir), "stats", types=types)
    return changed_stats_rows(rows, read_table(spark, data_dir, "char_stats"))


# Columns of char_info in the order of the info files' columns.
TABLE_COLUMNS = ["id", "name", "alignment", "gender", "eye_color", "race", "hair_color", "publisher",
                 "skin_color", "height", "weight"]


def info_upload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current table built from every info upload with char_info.

    One row per ID found in either: whether it is in the table and in the
    uploads, how many distinct versions the table holds for it, and whether
    the newest uploaded row equals one of those versions (NULL when the ID
    is missing on one side). Both sides are reduced to one row per ID or per
    (ID, version) before they meet, so an ID with many rows never multiplies.
    """
    values = uploads.INFO_COLUMNS
    current = current_info(None, info_updates(_lines(spark, data_dir)).select(*values, *INFO_ORDER))
    current = current.select(F.col("ID").cast("bigint").alias("ID"), *values[1:])
    table = read_table(spark, data_dir, "char_info").select(
        *[F.col(t).alias(u) for t, u in zip(TABLE_COLUMNS, values)])
    versions = table.distinct()
    per_id = versions.groupBy("ID").agg(F.count(F.lit(1)).alias("table_versions"))
    same = [current[c].eqNullSafe(versions[c]) for c in values]
    matched = current.join(versions, same, "left_semi").select("ID", F.lit(True).alias("match"))
    ids = (current.select("ID", F.lit(True).alias("in_uploads"))
           .join(per_id.withColumn("in_table", F.lit(True)), "ID", "full")
           .join(matched, "ID", "left"))
    both = F.col("in_uploads").isNotNull() & F.col("in_table").isNotNull()
    return ids.select("ID", F.coalesce("in_table", F.lit(False)).alias("in_table"),
                      F.coalesce("in_uploads", F.lit(False)).alias("in_uploads"),
                      F.coalesce("table_versions", F.lit(0)).cast("bigint").alias("table_versions"),
                      F.when(both, F.coalesce("match", F.lit(False))).alias("upload_matches_table"))


# --- Whole jobs on the uploaded files ---------------------------------------------------------

@dataclass
class InfoReport:
    profile: DataFrame
    named_count: DataFrame
    roster: DataFrame
    averages: DataFrame


def info_job(spark: SparkSession, rows: DataFrame, publisher: str = PUBLISHER,
             view_name: str = "characters") -> InfoReport:
    """The info job: profile the rows, register them for SQL, and answer the
    three publisher questions in SQL. Each answer is a lazy DataFrame."""
    profile = describe_columns(rows, uploads.INFO_COLUMNS)
    only = {"publisher": publisher}
    named = sql_over_view(spark, rows, f"SELECT count(Name) AS named FROM {view_name} WHERE Publisher = :publisher",
                          view_name, only)
    roster = spark.sql(f"SELECT Name, Gender, EyeColor, Race, HairColor FROM {view_name} WHERE Publisher = :publisher", only)
    averages = spark.sql(f"""
        SELECT Gender AS gender,
               CAST(ROUND(AVG(TRY_CAST(Height AS DECIMAL(30,6))), 2) AS DOUBLE) AS height,
               CAST(ROUND(AVG(TRY_CAST(Weight AS DECIMAL(30,6))), 0) AS DOUBLE) AS weight
        FROM {view_name}
        WHERE Publisher = :publisher AND Gender != '-'
        GROUP BY Gender
        ORDER BY height DESC NULLS LAST, gender ASC""", only)
    return InfoReport(profile, named, roster, averages)


def _kept(spark: SparkSession, job: str, rows: DataFrame, work: Callable[[DataFrame], dict[str, DataFrame]],
          folder: str | None) -> dict[str, DataFrame]:
    """Parse ``rows`` once, write every table that the job makes of them below
    ``folder`` (a new one for this run if None) and return the tables read back."""
    folder = folder or f"{table_root(spark)}/tabfit/{job}/{uuid.uuid4().hex}"
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return {name: write_table(table, f"{folder}/{name}") for name, table in work(rows).items()}
    finally:
        rows.unpersist()


def info_sql_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Mean height and weight per known gender of the publisher, from the uploaded info files.

    Writes the column profile, the count of named characters, the roster and
    these averages as tables below ``folder``."""
    report = _kept(spark, "info_report", uploads.scan_by_header(_lines(spark, data_dir), "info"), lambda rows: vars(info_job(spark, rows)), folder)
    return report["averages"].orderBy(F.col("height").desc_nulls_last(), "gender")


@dataclass
class RegressionReport:
    shaped: DataFrame
    profile: DataFrame
    coefficients: DataFrame
    predictions: DataFrame


def regression_job(rows: DataFrame, requests: DataFrame) -> RegressionReport:
    """The regression job: Total renamed label beside the six scores, their
    profile, the least-squares fit with R², and a prediction per request."""
    shaped = relational.project_label(rows, "Total", STAT_SCORES)
    profile = numeric_profile(describe_columns(shaped, [*STAT_SCORES, "label"]))
    model = regression.fit_linear(shaped, "label", STAT_SCORES)
    terms = ["intercept", *[s.lower() for s in STAT_SCORES]]
    coefficients = rows.sparkSession.createDataFrame(
        [(t, float(v), model.r2) for t, v in zip(terms, [model.intercept, *model.coefficients])],
        "term string, coefficient double, r2 double").withColumn(
        "r2_pct", round_half_up(F.col("r2") * 100))
    unique = requests.select("request_id", *[s.lower() for s in STAT_SCORES]).distinct()
    pred = model.prediction([s.lower() for s in STAT_SCORES])
    predictions = unique.select("request_id", pred.alias("predicted_total"),
                                round_half_up(pred).alias("predicted_rounded"))
    return RegressionReport(shaped, profile, coefficients, predictions)


def stats_regression_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Least-squares coefficients of Total on the six scores from the uploaded stats files, with R².

    Writes the column profile, these coefficients and a prediction for every
    score request as tables below ``folder``."""
    def work(rows: DataFrame) -> dict[str, DataFrame]:
        report = regression_job(rows, read_table(spark, data_dir, "score_requests"))
        return {"profile": report.profile, "coefficients": report.coefficients.coalesce(1), "predictions": report.predictions}

    return _kept(spark, "regression_report", uploads.scan_by_header(_lines(spark, data_dir), "stats"), work, folder)["coefficients"]


@dataclass
class ClassifierReport:
    profile: DataFrame
    evaluation: DataFrame


def classifier_job(rows: DataFrame, seed: int = 42) -> ClassifierReport:
    """The classifier job: profile the model columns, split by a hash of Name,
    fit the pipeline on training rows and evaluate the held-out rows."""
    shaped = rows.select(F.col("Validation").alias("label"), "Name", "Alignment", *STAT_SCORES, "Total")
    profile = describe_columns(shaped, ["Alignment", "label", *STAT_SCORES, "Total"])
    complete = complete_labelled_rows(shaped.withColumnRenamed("label", "Validation"), label="Validation",
                                      categorical="Alignment", numbers=[*STAT_SCORES, "Total"])
    # The parsed rows feed the split check, every fitting pass and the test
    # scoring; they are parsed once and kept for the length of the job.
    split = features.keyed_split(complete, "Name", seed=seed, null_side="train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_alignment_pipeline(features.side(split, "train"), "Alignment", [*STAT_SCORES, "Total"])
        scored = score_alignment_pipeline(model, features.side(split, "test"))
        matrix = evaluation.confusion_matrix(scored)
        pct = F.try_divide(F.col("tp") + F.col("tn"), F.col("total")) * 100
        out = matrix.select("tp", "tn", "fp", "fn", "total", "share_tp", "share_tn", "share_fp", "share_fn",
                            F.when(F.col("total") > 0, round_half_up(pct)).alias("accuracy_pct"),
                            F.col("rows").alias("test_rows"))
        out = rows.sparkSession.createDataFrame(out.collect(), out.schema)
    finally:
        split.unpersist()
    return ClassifierReport(profile, out)


def alignment_classification_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Held-out confusion matrix and accuracy of the classifier trained on the uploaded labelled files.

    Writes the column profile and this evaluation as tables below ``folder``."""
    rows = uploads.scan_by_position(_lines(spark, data_dir), strict=True)
    return _kept(spark, "classification_report", rows, lambda rows: vars(classifier_job(rows)), folder)["evaluation"]
