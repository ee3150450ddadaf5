"""Jobs over the score tables: the regression workload and its checks,
score profiles, validation of stats rows and score requests, and joins of
the score tables with the info table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.functions import round_half_up, utc_date
from tabfit.operators import regression, relational
from tabfit.operators.profile import describe_columns, numeric_profile
from tabfit.sources.tables import CHARACTER_TABLES, read_table

# The six power scores, in file order, and the stated total.
SCORES = ["intelligence", "strength", "speed", "durability", "power", "combat"]
# Scores of a placeholder row for an unknown character.
PLACEHOLDER_SCORES = {"intelligence": 1, "strength": 1, "speed": 1, "durability": 1, "power": 0, "combat": 1}


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "char_stats")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


# --- Shaping and profiling ------------------------------------------------------------

def project_label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regression input: total renamed label, next to the six scores."""
    return relational.project_label(_stats(spark, data_dir), "total", SCORES)


PROJECT_LABEL_STATS_SQL = f"SELECT total AS label, {', '.join(SCORES)} FROM char_stats"


def profile_stats_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the six scores and the label (total), one pass."""
    shaped = project_label_stats(spark, data_dir)
    return numeric_profile(describe_columns(shaped, [*SCORES, "label"]))


PROFILE_STATS_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{out}' AS column_name, 'int' AS data_type, count({c}) AS n, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev, min({c})::DOUBLE AS min_num, max({c})::DOUBLE AS max_num FROM char_stats"
    for out, c in [*[(s, s) for s in SCORES], ("label", "total")])


# --- Validation of stats rows ----------------------------------------------------------

def stats_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose stated total is not the sum of the six scores."""
    rows = regression.training_rows(_stats(spark, data_dir), "total", SCORES)
    computed = sum((F.col(s).cast("bigint") for s in SCORES[1:]), F.col(SCORES[0]).cast("bigint"))
    return (rows.select("name", "total", computed.alias("computed"))
            .where(F.col("total") != F.col("computed"))
            .select("name", "total", "computed", (F.col("total") - F.col("computed")).alias("diff")))


STATS_TOTAL_MISMATCH_SQL = f"""
SELECT name, total, ({' + '.join(f'{s}::BIGINT' for s in SCORES)}) AS computed,
       total - ({' + '.join(f'{s}::BIGINT' for s in SCORES)}) AS diff
FROM char_stats
WHERE total IS NOT NULL AND {' AND '.join(f'{s} IS NOT NULL' for s in SCORES)}
  AND total <> ({' + '.join(f'{s}::BIGINT' for s in SCORES)})
"""


def _placeholder_condition():
    cond = None
    for s, v in PLACEHOLDER_SCORES.items():
        c = F.col(s) == F.lit(v)
        cond = c if cond is None else cond & c
    return cond


def unknown_stats_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder rows (scores 1,1,1,1,0,1 for intelligence..combat) per alignment."""
    return (_stats(spark, data_dir).groupBy("alignment")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(_placeholder_condition()).alias("placeholders"))
            .select("alignment", "rows", "placeholders", (F.col("placeholders") / F.col("rows")).alias("share")))


UNKNOWN_STATS_ROWS_SQL = f"""
SELECT alignment, count(*) AS rows,
       count(*) FILTER (WHERE {' AND '.join(f'{s} = {v}' for s, v in PLACEHOLDER_SCORES.items())}) AS placeholders,
       placeholders / rows AS share
FROM char_stats GROUP BY alignment
"""


def stats_means_by_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each score and of the total per alignment value (NULL its own group)."""
    return (_stats(spark, data_dir).groupBy("alignment")
            .agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in [*SCORES, "total"]]))


STATS_MEANS_BY_ALIGNMENT_SQL = f"""
SELECT alignment, count(*) AS n, {', '.join(f'avg({c}) AS mean_{c}' for c in [*SCORES, 'total'])}
FROM char_stats GROUP BY alignment
"""


def score_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of the six scores and the total, one pass.

    Each unordered pair is computed once and emitted in both orders; the
    diagonal is 1 unless the column is constant.
    """
    cols = [*SCORES, "total"]
    rows = regression.training_rows(_stats(spark, data_dir), "total", SCORES)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, a in enumerate(cols):
        aggs.append(F.var_samp(a).alias(f"v{i}"))
        for j in range(i + 1, len(cols)):
            aggs.append(F.corr(a, cols[j]).alias(f"r{i}_{j}"))
    wide = rows.agg(*aggs)
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                r = F.when(F.col(f"v{i}") > 0, F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                r = F.when(~F.isnan(F.col(f"r{lo}_{hi}")), F.col(f"r{lo}_{hi}"))
            pairs.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), r.alias("r"), F.col("n").alias("n")))
    return wide.select(F.inline(F.array(*pairs)))


def _corr_sql() -> str:
    cols = [*SCORES, "total"]
    where = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    parts = []
    for a in cols:
        for b in cols:
            r = (f"CASE WHEN var_samp({a}) > 0 THEN 1.0 END" if a == b
                 else f"CASE WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END")
            parts.append(f"SELECT '{a}' AS x, '{b}' AS y, {r} AS r, count(*) AS n FROM char_stats WHERE {where}")
    return "\nUNION ALL\n".join(parts)


SCORE_CORRELATION_MATRIX_SQL = _corr_sql()


# --- The regression workload -------------------------------------------------------------

def linear_fit_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of total on the six scores, over every complete row."""
    fit = regression.linear_fit_table(_stats(spark, data_dir), "total", SCORES)
    return fit.select("term", "coefficient", "n")


def linear_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training R² of the fit, also as a whole percentage."""
    fit = regression.linear_fit_table(_stats(spark, data_dir), "total", SCORES)
    return (fit.where(F.col("term") == "intercept")
            .select("r2", round_half_up(F.col("r2") * 100).alias("r2_pct"), "n"))


def fit_total_model(spark: SparkSession, data_dir: str) -> regression.LinearFit:
    """The fitted model of total on the six scores."""
    return regression.fit_linear(_stats(spark, data_dir), "total", SCORES)


def score_requests_with(model: regression.LinearFit, requests: DataFrame) -> DataFrame:
    """One prediction per request id (resent copies once), rounded half up.

    Resent copies are whole-row copies, so ``distinct`` over the needed
    columns removes them with a hash aggregate.
    """
    unique = requests.select("request_id", "name", *SCORES).distinct()
    predicted = model.prediction(SCORES)
    return unique.select("request_id", "name", predicted.alias("predicted_total"),
                         round_half_up(predicted).alias("predicted_rounded"))


def linear_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted total of every score request, with scores used as given."""
    return score_requests_with(fit_total_model(spark, data_dir), _requests(spark, data_dir))


def linear_score_stats_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stats row with its prediction and residual."""
    model = fit_total_model(spark, data_dir)
    pred = model.prediction(SCORES)
    return _stats(spark, data_dir).select(
        "name", "total", pred.alias("prediction"), (F.col("total") - pred).alias("residual"))


def regression_largest_residuals(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k rows the regression explains worst, by absolute residual."""
    model = fit_total_model(spark, data_dir)
    pred = model.prediction(SCORES)
    scored = _stats(spark, data_dir).select(
        "name", "total", *SCORES, pred.alias("prediction"), (F.col("total") - pred).alias("residual"))
    scored = scored.where(F.col("residual").isNotNull())
    order = [F.desc(F.abs("residual")), F.asc("name"), *[F.asc(s) for s in SCORES]]
    top = relational.top_k(scored, order, k)
    return top.select("rank", "name", "total", "prediction", "residual")


def linear_fit_per_alignment(spark: SparkSession, data_dir: str, min_rows: int = 8) -> DataFrame:
    """A separate least-squares fit per alignment value, for groups of at least
    ``min_rows`` complete rows with a full-rank design."""
    return regression.linear_fit_table(_stats(spark, data_dir), "total", SCORES, by=["alignment"],
                                       min_rows=min_rows)


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, R² and the predicted total of every score request, as one table."""
    model = fit_total_model(spark, data_dir)
    scored = score_requests_with(model, _requests(spark, data_dir))
    r2 = F.lit(model.r2).cast("double")
    return scored.select("request_id", "predicted_total", "predicted_rounded", r2.alias("r2"),
                         round_half_up(r2 * 100).alias("r2_pct"))


# --- Score requests --------------------------------------------------------------------------

def requests_per_day(spark: SparkSession, data_dir: str, late_after_s: int = 3600) -> DataFrame:
    """Requests per UTC day of request time, how many arrived late, and the longest delay."""
    req = _requests(spark, data_dir)
    delay_us = F.unix_micros("received_at") - F.unix_micros("requested_at")
    per_request = (req.groupBy(utc_date("requested_at").alias("day"), "request_id")
                   .agg(F.max(delay_us).alias("delay_us")))
    return (per_request.groupBy("day")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("delay_us") > F.lit(late_after_s * 1_000_000)).alias("late"),
                 F.max(F.floor(F.col("delay_us") / F.lit(1_000_000))).cast("bigint").alias("max_delay_s")))


REQUESTS_PER_DAY_SQL = """
WITH r AS (SELECT DISTINCT request_id, CAST(timezone('UTC', requested_at) AS DATE) AS day,
                  epoch_us(received_at) - epoch_us(requested_at) AS delay_us FROM score_requests)
SELECT day, count(*) AS requests, count(*) FILTER (WHERE delay_us > 3600000000) AS late,
       max(floor(delay_us / 1000000))::BIGINT AS max_delay_s
FROM r GROUP BY day
"""


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with a missing score or a score outside 0..100.

    Copies are identical, so rows are judged first and only the flagged ones
    are de-duplicated: the shuffle carries the few bad requests, not all.
    """
    missing = sum((F.col(s).isNull().cast("int") for s in SCORES[1:]), F.col(SCORES[0]).isNull().cast("int"))
    out = sum((F.coalesce(((F.col(s) < 0) | (F.col(s) > 100)).cast("int"), F.lit(0)) for s in SCORES[1:]),
              F.coalesce(((F.col(SCORES[0]) < 0) | (F.col(SCORES[0]) > 100)).cast("int"), F.lit(0)))
    judged = _requests(spark, data_dir).select("request_id", missing.alias("missing"), out.alias("out_of_range"))
    return judged.where((F.col("missing") > 0) | (F.col("out_of_range") > 0)).dropDuplicates(["request_id"])


REQUEST_VALIDATION_SQL = f"""
SELECT DISTINCT request_id,
       CAST({' + '.join(f'({s} IS NULL)::INT' for s in SCORES)} AS INTEGER) AS missing,
       CAST({' + '.join(f'coalesce(({s} < 0 OR {s} > 100)::INT, 0)' for s in SCORES)} AS INTEGER) AS out_of_range
FROM score_requests
WHERE {' OR '.join(f'{s} IS NULL OR {s} < 0 OR {s} > 100' for s in SCORES)}
"""


# --- Joins with the info table -----------------------------------------------------------------

def character_card_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """One card per name found in both info and stats.

    Both sides are aggregated by name before the join, so a name shared by
    many records is one row on each side, and the two aggregates arrive
    hash-partitioned on the join key with no further shuffle.
    """
    info = (read_table(spark, data_dir, "char_info").where(F.col("name").isNotNull())
            .groupBy("name").agg(F.count(F.lit(1)).alias("info_records"), F.count_distinct("id").alias("ids"),
                                 F.count_distinct("publisher").alias("publishers")))
    stats = (_stats(spark, data_dir).groupBy("name")
             .agg(F.count(F.lit(1)).alias("stats_records"), F.avg("total").alias("mean_total"),
                  F.max("total").alias("max_total")))
    return info.join(stats, "name").select("name", "info_records", "ids", "publishers", "stats_records",
                                           "mean_total", "max_total")


CHARACTER_CARD_BY_NAME_SQL = """
WITH i AS (SELECT name, count(*) AS info_records, count(DISTINCT id) AS ids, count(DISTINCT publisher) AS publishers
           FROM char_info WHERE name IS NOT NULL GROUP BY name),
     s AS (SELECT name, count(*) AS stats_records, avg(total) AS mean_total, max(total) AS max_total
           FROM char_stats GROUP BY name)
SELECT name, info_records, ids, publishers, stats_records, mean_total, max_total FROM i JOIN s USING (name)
"""


def stats_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stats and labelled rows name a character the info table lacks.

    Each score table is first reduced to one row per name, then left-joined
    with the distinct info names: both sides are name-partitioned aggregates.
    """
    names = (read_table(spark, data_dir, "char_info").where(F.col("name").isNotNull())
             .select("name").distinct().withColumn("known", F.lit(True)))
    parts = []
    for table in ("char_stats", "char_stats_labelled"):
        per_name = read_table(spark, data_dir, table).groupBy("name").agg(F.count(F.lit(1)).alias("c"))
        joined = per_name.join(names, "name", "left")
        parts.append(joined.agg(
            F.sum("c").alias("rows"),
            F.sum(F.when(F.col("known"), F.col("c")).otherwise(0)).alias("matched"),
            F.count_if(F.col("known").isNull()).alias("unmatched_names"))
            .select(F.lit(table).alias("table_name"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
                    (F.coalesce("rows", F.lit(0)) - F.coalesce("matched", F.lit(0))).cast("bigint").alias("unmatched"),
                    "unmatched_names"))
    return parts[0].unionByName(parts[1])


STATS_COVERAGE_SQL = """
WITH n AS (SELECT DISTINCT name FROM char_info WHERE name IS NOT NULL),
t AS (SELECT 'char_stats' AS table_name, name FROM char_stats
      UNION ALL SELECT 'char_stats_labelled', name FROM char_stats_labelled)
SELECT table_name, count(*) AS rows, count(n.name) AS matched, count(*) - count(n.name) AS unmatched,
       count(DISTINCT CASE WHEN n.name IS NULL THEN t.name END) AS unmatched_names
FROM t LEFT JOIN n ON t.name = n.name GROUP BY table_name
"""


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct rows of each character table."""
    return relational.row_counts({t: read_table(spark, data_dir, t) for t in CHARACTER_TABLES})


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows" for t in CHARACTER_TABLES)
