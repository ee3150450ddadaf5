"""Jobs over ``char_info``: the three publisher questions, their
whole-table variants, profiles and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabfit.functions import rounded_mean, strip_outer_space
from tabfit.operators import quality, relational
from tabfit.operators.profile import describe_columns
from tabfit.sources.tables import read_table

# Publisher whose characters the three SQL questions ask about.
PUBLISHER = "Meridian Comics"
INFO_COLUMNS = ["id", "name", "alignment", "gender", "eye_color", "race", "hair_color",
                "publisher", "skin_color", "height", "weight"]
CATEGORY_COLUMNS = ["alignment", "gender", "eye_color", "race", "hair_color", "skin_color", "publisher"]


def rounded_mean_sql(col: str, digits: int, where: str | None = None) -> str:
    """DuckDB text for the mean of ``col`` rounded half away from zero, computed
    exactly on values read at 6 decimal places."""
    flt = f" FILTER (WHERE {where})" if where else ""
    units = f"sum(CAST(round({col} * 1000000) AS HUGEINT)){flt}"
    n = f"count({col}){flt}"
    scale = 10 ** digits
    return (f"(CASE WHEN {n} = 0 THEN NULL ELSE sign({units}) * "
            f"((abs({units}) * {2 * scale} + {n} * 1000000) // ({n} * 2000000)) / {float(scale)} END)")


def _info(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "char_info")


# --- The three questions, for one publisher -------------------------------------------

def publisher_named_count(spark: SparkSession, data_dir: str, publisher: str = PUBLISHER) -> DataFrame:
    """How many named characters does the publisher have? NULL names are not counted."""
    rows = relational.filter_equals(_info(spark, data_dir), "publisher", publisher)
    return rows.agg(F.count("name").alias("named"))


PUBLISHER_NAMED_COUNT_SQL = f"""
SELECT count(name) AS named FROM char_info WHERE publisher = '{PUBLISHER}'
"""


def publisher_roster(spark: SparkSession, data_dir: str, publisher: str = PUBLISHER) -> DataFrame:
    """Every record of the publisher with its descriptive attributes, unlimited."""
    rows = relational.filter_equals(_info(spark, data_dir), "publisher", publisher)
    return rows.select("id", "name", "gender", "eye_color", "race", "hair_color")


PUBLISHER_ROSTER_SQL = f"""
SELECT id, name, gender, eye_color, race, hair_color FROM char_info WHERE publisher = '{PUBLISHER}'
"""


def publisher_gender_averages(spark: SparkSession, data_dir: str, publisher: str = PUBLISHER) -> DataFrame:
    """Mean height (2 places) and weight (0 places) per known gender of the
    publisher, tallest first. -99 and giant values are averaged as given."""
    rows = relational.filter_known(
        relational.filter_equals(_info(spark, data_dir), "publisher", publisher), "gender")
    means = relational.group_mean(rows, ["gender"], ["height", "weight"], digits={"height": 2, "weight": 0})
    return means.orderBy(F.desc_nulls_last("height"), F.asc("gender"))


PUBLISHER_GENDER_AVERAGES_SQL = f"""
SELECT gender, {rounded_mean_sql("height", 2)} AS height, {rounded_mean_sql("weight", 0)} AS weight
FROM char_info WHERE publisher = '{PUBLISHER}' AND gender <> '-'
GROUP BY gender ORDER BY height DESC NULLS LAST, gender ASC
"""


# --- The questions for every publisher at once ---------------------------------------

def named_count_per_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, named records and distinct ids per publisher spelling (NULL its own group)."""
    return (_info(spark, data_dir).groupBy("publisher")
            .agg(F.count(F.lit(1)).alias("records"), F.count("name").alias("named"),
                 F.count_distinct("id").alias("distinct_ids")))


NAMED_COUNT_PER_PUBLISHER_SQL = """
SELECT publisher, count(*) AS records, count(name) AS named, count(DISTINCT id) AS distinct_ids
FROM char_info GROUP BY publisher
"""


def gender_averages_per_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mean height and weight per (publisher, known gender)."""
    rows = relational.filter_known(_info(spark, data_dir).where(F.col("publisher").isNotNull()), "gender")
    means = relational.group_mean(rows, ["publisher", "gender"], ["height", "weight"],
                                  digits={"height": 2, "weight": 0}, counts=True)
    return means.select("publisher", "gender", "n", "height", "weight")


GENDER_AVERAGES_PER_PUBLISHER_SQL = f"""
SELECT publisher, gender, count(*) AS n, {rounded_mean_sql("height", 2)} AS height,
       {rounded_mean_sql("weight", 0)} AS weight
FROM char_info WHERE publisher IS NOT NULL AND gender <> '-'
GROUP BY publisher, gender
"""


def gender_mean_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean height and weight per gender value, NULL and '-' included as groups."""
    means = relational.group_mean(_info(spark, data_dir), ["gender"], ["height", "weight"], counts=True)
    return means.select("gender", "n", "n_height", "n_weight",
                        F.col("height").alias("mean_height"), F.col("weight").alias("mean_weight"))


GENDER_MEAN_MEASURES_SQL = """
SELECT gender, count(*) AS n, count(height) AS n_height, count(weight) AS n_weight,
       avg(height) AS mean_height, avg(weight) AS mean_weight
FROM char_info GROUP BY gender
"""


def placeholder_aware_averages(spark: SparkSession, data_dir: str, sentinel: float = -99.0) -> DataFrame:
    """As the per-publisher averages, with the -99 sentinel read as missing."""
    rows = relational.filter_known(_info(spark, data_dir).where(F.col("publisher").isNotNull()), "gender")
    means = relational.group_mean(rows, ["publisher", "gender"], ["height", "weight"],
                                  digits={"height": 2, "weight": 0}, missing=sentinel, counts=True)
    return means.select("publisher", "gender", "n_height", "n_weight", "height", "weight")


PLACEHOLDER_AWARE_AVERAGES_SQL = f"""
SELECT publisher, gender,
       count(height) FILTER (WHERE height <> -99) AS n_height,
       count(weight) FILTER (WHERE weight <> -99) AS n_weight,
       {rounded_mean_sql("height", 2, "height <> -99")} AS height,
       {rounded_mean_sql("weight", 0, "weight <> -99")} AS weight
FROM char_info WHERE publisher IS NOT NULL AND gender <> '-'
GROUP BY publisher, gender
"""


def publisher_canonical_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The third question for every publisher at once, with spelling variants
    of a publisher (case, outer spaces) answered together: rows, spellings,
    and mean height (2 places) and weight (0 places) per known gender."""
    rows = relational.filter_known(_info(spark, data_dir).where(F.col("publisher").isNotNull()), "gender")
    rows = rows.withColumn("canonical", F.lower(strip_outer_space("publisher")))
    return (rows.groupBy("canonical", "gender")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("publisher").alias("spellings"),
                 rounded_mean("height", 2).alias("height"), rounded_mean("weight", 0).alias("weight")))


PUBLISHER_CANONICAL_AVERAGES_SQL = f"""
SELECT lower(regexp_replace(publisher, '^\\s+|\\s+$', '', 'g')) AS canonical, gender, count(*) AS n,
       count(DISTINCT publisher) AS spellings, {rounded_mean_sql("height", 2)} AS height,
       {rounded_mean_sql("weight", 0)} AS weight
FROM char_info WHERE publisher IS NOT NULL AND gender <> '-'
GROUP BY 1, gender
"""


def alignment_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (publisher, alignment), with the share of the publisher's records."""
    counts = _info(spark, data_dir).groupBy("publisher", "alignment").agg(F.count(F.lit(1)).alias("n"))
    # The window spans the few alignment rows of one publisher, after aggregation.
    return counts.select("publisher", "alignment", "n",
                         (F.col("n") / F.sum("n").over(Window.partitionBy("publisher"))).alias("share"))


ALIGNMENT_BY_PUBLISHER_SQL = """
SELECT publisher, alignment, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY publisher) AS share
FROM char_info GROUP BY publisher, alignment
"""


# --- Ordered reports ------------------------------------------------------------------

def top_heaviest_characters(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k heaviest records, ties by id then name (NULL first)."""
    rows = _info(spark, data_dir).where(F.col("weight").isNotNull()).select("id", "name", "publisher", "weight")
    return relational.top_k(rows, [F.desc("weight"), F.asc("id"), F.asc_nulls_first("name")], k)


TOP_HEAVIEST_CHARACTERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY weight DESC, id ASC, name ASC NULLS FIRST) AS INTEGER) AS rank,
       id, name, publisher, weight
FROM char_info WHERE weight IS NOT NULL
QUALIFY rank <= 20
"""


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n records in a total order over all columns: a repeatable ``show()``."""
    order = [F.asc("id")] + [F.asc_nulls_first(c) for c in INFO_COLUMNS[1:]]
    return relational.top_k(_info(spark, data_dir), order, n, rank_col="pos")


PREVIEW_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id, name NULLS FIRST, alignment NULLS FIRST, gender NULLS FIRST,
       eye_color NULLS FIRST, race NULLS FIRST, hair_color NULLS FIRST, publisher NULLS FIRST,
       skin_color NULLS FIRST, height NULLS FIRST, weight NULLS FIRST) AS INTEGER) AS pos, *
FROM char_info QUALIFY pos <= 20
"""


# --- Profiles and quality --------------------------------------------------------------

def profile_info_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eleven columns profiled in one pass."""
    return describe_columns(_info(spark, data_dir), INFO_COLUMNS)


def _profile_sql(table: str, numeric: list[tuple[str, str, str]], text: list[str], with_text: bool = True) -> str:
    parts = []
    for out_name, col, dtype in numeric:
        extra = ", NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text" if with_text else ""
        parts.append(f"SELECT '{out_name}' AS column_name, '{dtype}' AS data_type, count({col}) AS n, "
                     f"avg({col}) AS mean, stddev_samp({col}) AS stddev, "
                     f"min({col})::DOUBLE AS min_num, max({col})::DOUBLE AS max_num{extra} FROM {table}")
    for col in text:
        number = (f"FILTER (WHERE regexp_full_match({col}, "
                  r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))")
        parts.append(f"SELECT '{col}' AS column_name, 'string' AS data_type, count({col}) AS n, "
                     f"avg(TRY_CAST({col} AS DOUBLE)) {number} AS mean, "
                     f"stddev_samp(TRY_CAST({col} AS DOUBLE)) {number} AS stddev, "
                     f"NULL::DOUBLE AS min_num, NULL::DOUBLE AS max_num, min({col}) AS min_text, "
                     f"max({col}) AS max_text FROM {table}")
    return "\nUNION ALL\n".join(parts)


PROFILE_INFO_COLUMNS_SQL = _profile_sql(
    "char_info", [("id", "id", "bigint"), ("height", "height", "double"), ("weight", "weight", "double")],
    ["name", "alignment", "gender", "eye_color", "race", "hair_color", "publisher", "skin_color"])


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, '-' placeholders, -99 sentinels and padded values per column."""
    return quality.missing_value_report(_info(spark, data_dir).select(*INFO_COLUMNS))


def _missing_sql() -> str:
    parts = []
    for c in INFO_COLUMNS:
        text = c not in ("id", "height", "weight")
        dash = f"count(*) FILTER (WHERE {c} = '-')" if text else "0::BIGINT"
        sentinel = "0::BIGINT" if text else f"count(*) FILTER (WHERE {c} = -99)"
        padded = (f"count(*) FILTER (WHERE {c} <> regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
                  if text else "0::BIGINT")
        parts.append(f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
                     f"{dash} AS dash, {sentinel} AS sentinel, {padded} AS padded, "
                     f"count(*) - count(*) FILTER (WHERE {c} IS NULL) - {dash} - {sentinel} AS usable FROM char_info")
    return "\nUNION ALL\n".join(parts)


MISSING_VALUE_REPORT_SQL = _missing_sql()


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency, share and rank of every value of the categorical columns."""
    return quality.value_counts(_info(spark, data_dir), CATEGORY_COLUMNS)


CATEGORY_VALUE_COUNTS_SQL = "WITH melted AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM char_info" for c in CATEGORY_COLUMNS) + """
), counts AS (SELECT column_name, value, count(*) AS n FROM melted GROUP BY column_name, value)
SELECT column_name, value, n, n / sum(n) OVER (PARTITION BY column_name) AS share,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC NULLS LAST) AS INTEGER) AS rank
FROM counts
"""


def publisher_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishers written more than one way, by their trimmed lower-case form."""
    return quality.spelling_variants(_info(spark, data_dir), "publisher")


PUBLISHER_SPELLING_VARIANTS_SQL = """
WITH s AS (
  SELECT lower(regexp_replace(publisher, '^\\s+|\\s+$', '', 'g')) AS canonical, publisher AS raw, count(*) AS n
  FROM char_info WHERE publisher IS NOT NULL GROUP BY 1, 2)
SELECT canonical, count(*) AS spellings, sum(n)::BIGINT AS records, arg_min(raw, (-n, raw)) AS top_spelling
FROM s GROUP BY canonical HAVING count(*) >= 2
"""


def duplicate_info_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records occurring more than once in identical form, with their copy count."""
    return quality.exact_duplicates(_info(spark, data_dir).select(*INFO_COLUMNS), ["id", "name"])


DUPLICATE_INFO_ROWS_SQL = f"""
SELECT id, name, count(*) AS copies FROM char_info GROUP BY {", ".join(INFO_COLUMNS)} HAVING count(*) >= 2
"""


def conflicting_info_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with two or more distinct versions, and which columns differ."""
    return quality.conflicting_versions(_info(spark, data_dir).select(*INFO_COLUMNS), "id")


def _conflicting_sql() -> str:
    cols = INFO_COLUMNS[1:]
    flags = ", ".join(
        f"CASE WHEN min({c}) <> max({c}) OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END"
        for c in cols)
    return f"""
WITH v AS (SELECT DISTINCT * FROM char_info)
SELECT id, count(*) AS versions, concat_ws(',', {flags}) AS differing
FROM v GROUP BY id HAVING count(*) >= 2
"""


CONFLICTING_INFO_IDS_SQL = _conflicting_sql()


def info_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The info table with exact duplicate rows removed."""
    return _info(spark, data_dir).select(*INFO_COLUMNS).distinct()


INFO_DEDUPLICATED_SQL = "SELECT DISTINCT * FROM char_info"


def duplicate_names_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names carried by two or more distinct ids."""
    rows = _info(spark, data_dir).where(F.col("name").isNotNull())
    return (rows.groupBy("name")
            .agg(F.count_distinct("id").alias("ids"), F.count(F.lit(1)).alias("records"),
                 F.count_distinct("publisher").alias("publishers"))
            .where(F.col("ids") >= 2))


DUPLICATE_NAMES_REPORT_SQL = """
SELECT name, count(DISTINCT id) AS ids, count(*) AS records, count(DISTINCT publisher) AS publishers
FROM char_info WHERE name IS NOT NULL GROUP BY name HAVING count(DISTINCT id) >= 2
"""


# --- Cheap estimates and correlations ------------------------------------------------

def approx_distinct_per_column(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values of every column, in one pass.

    Each column is summarised by a Datasketches HLL sketch of 2^lg_config_k
    buckets (relative standard error about 0.8% at the default), held as
    one compact binary buffer and merged map-side, so the pass costs the same
    however many rows share a value. Doubles are sketched by their exact text
    form, which is distinct for distinct values.
    """
    info = _info(spark, data_dir).select(*INFO_COLUMNS)
    types = dict(info.dtypes)

    def sketch_input(c: str):
        return F.col(c).cast("string") if types[c] in ("double", "float") else F.col(c)

    parts = [F.struct(F.lit(c).alias("column_name"),
                      F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(c), lg_config_k)).alias("approx_distinct"))
             for c in INFO_COLUMNS]
    return info.agg(F.array(*parts).alias("a")).select(F.inline("a"))


def approx_quantiles_measures(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of height and weight per known gender, -99 left out.

    ``percentile_approx`` merges fixed-size summaries, so a dominant gender is
    summarised like any other; its rank error is about n / accuracy.
    """
    rows = relational.filter_known(_info(spark, data_dir), "gender")
    melted = rows.select("gender", F.inline(F.array(
        F.struct(F.lit("height").alias("measure"), F.col("height").alias("v")),
        F.struct(F.lit("weight").alias("measure"), F.col("weight").alias("v")))))
    kept = melted.where(F.col("v").isNotNull() & (F.col("v") != F.lit(-99.0)))
    q = F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy)
    return (kept.groupBy("gender", "measure").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("gender", "measure", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75")))


def height_weight_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of height and weight per known gender, sentinels and nulls left out."""
    rows = relational.filter_known(_info(spark, data_dir), "gender").where(
        F.col("height").isNotNull() & F.col("weight").isNotNull()
        & (F.col("height") != F.lit(-99.0)) & (F.col("weight") != F.lit(-99.0)))
    r = F.corr("height", "weight")
    return (rows.groupBy("gender").agg(F.count(F.lit(1)).alias("n"), r.alias("r"))
            .select("gender", "n", F.when(~F.isnan("r"), F.col("r")).alias("r")))


HEIGHT_WEIGHT_CORRELATION_SQL = """
SELECT gender, count(*) AS n, CASE WHEN isnan(corr(height, weight)) THEN NULL ELSE corr(height, weight) END AS r
FROM char_info
WHERE gender <> '-' AND height IS NOT NULL AND weight IS NOT NULL AND height <> -99 AND weight <> -99
GROUP BY gender
"""
