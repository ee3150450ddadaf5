"""Uploaded CSV files, delivered as a table of lines.

Each row of the lines table is one line of one upload of a file:
``file_name``, ``line_no`` (from 1), ``line`` (without its line feed) and
``uploaded_at``. Files live under ``landing/<kind>/`` where kind is info,
stats or labelled; line 1 is a header naming the columns.

Everything here is a DataFrame transformation:

* copies of an upload (equal file_name, uploaded_at and line_no) count once;
* a file is read from its latest upload unless every upload is asked for;
* each line is joined with its upload's header (one small row per upload,
  which adaptive execution broadcasts once it has measured it);
* fields are split with Spark's CSV parser (``from_csv``: commas, double
  quotes, doubled quotes; an empty field is NULL) and bound to columns by
  header name or by position;
* each line gets the first reason it cannot become a row, or none.

No step groups the lines of a file together, so one file holding a large
share of all lines is spread over as many tasks as any other data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabfit.functions import utc_date

# Column names of each kind of file, in their standard order.
INFO_COLUMNS = ["ID", "Name", "Alignment", "Gender", "EyeColor", "Race", "HairColor", "Publisher",
                "SkinColor", "Height", "Weight"]
STATS_COLUMNS = ["Name", "Alignment", "Intelligence", "Strength", "Speed", "Durability", "Power",
                 "Combat", "Total"]
LABELLED_COLUMNS = ["Name", "Alignment", "Validation", "Intelligence", "Strength", "Speed", "Durability",
                    "Power", "Combat", "Total"]
KIND_COLUMNS = {"info": INFO_COLUMNS, "stats": STATS_COLUMNS, "labelled": LABELLED_COLUMNS}
# The declared schema of labelled files: two strings, then eight 32-bit integers, bound by position.
LABELLED_SCHEMA = T.StructType(
    [T.StructField("Name", T.StringType()), T.StructField("Alignment", T.StringType())]
    + [T.StructField(c, T.IntegerType()) for c in LABELLED_COLUMNS[2:]])
LABELLED_HEADER = ",".join(LABELLED_COLUMNS)
# The lines table: one row per line of one upload of a file.
LINE_COLUMNS_DDL = "file_name string, line_no int, line string, uploaded_at timestamp"

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}

# Rejection reasons, in the order a line is judged.
REASONS = ("blank", "field_count", "bad_header", "not_integer")


def file_kind(file_name: Column | str = "file_name") -> Column:
    """The folder after ``landing/``: info, stats or labelled."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"^landing/([^/]+)/", 1)


def clean_text(line: Column, line_no: Column) -> Column:
    """The line without trailing carriage returns and, on line 1, a byte-order mark."""
    no_cr = F.regexp_replace(line, r"\r+$", "")
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def field_count(text: Column) -> Column:
    """Number of CSV fields: commas outside quoted fields, plus one.

    A quoted field starts right after a comma (or at the line start) and runs
    to its closing quote, or to the end of the line if it never closes, as
    the CSV parser reads it.
    """
    outside = F.regexp_replace(text, r'(^|,)"[^"]*+(?:""[^"]*+)*+"?', "$1")
    return (F.length(outside) - F.length(F.regexp_replace(outside, ",", "")) + F.lit(1)).cast("int")


def split_fields(text: Column, width: int) -> Column:
    """The first ``width`` CSV fields of the text as an array of strings,
    padded with NULLs when the line is shorter."""
    schema = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(width)])
    parsed = F.from_csv(text, schema.simpleString(), _CSV_OPTIONS)
    return F.array(*[parsed[f"f{i}"] for i in range(width)])


def strict_int(value: Column) -> Column:
    """The text as a 32-bit integer, or NULL unless all of it is one ('57.0', 'n/a' and ' 5' are not)."""
    return F.when(value.rlike(_INTEGER_TEXT), value.try_cast("int"))


def strict_long(value: Column) -> Column:
    return F.when(value.rlike(_INTEGER_TEXT), value.try_cast("bigint"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, uploaded_at, line_no): copies of an upload count once.

    Rows equal in those three columns are whole copies, so a plain
    ``distinct`` over the line columns removes them with a hash aggregate
    (map-side combined) rather than a sort.
    """
    return lines.distinct()


def latest_uploads(lines: DataFrame) -> DataFrame:
    """The (file_name, uploaded_at) of each file's latest upload."""
    return lines.groupBy("file_name").agg(F.max("uploaded_at").alias("uploaded_at"))


def widest_header(lines: DataFrame) -> int:
    """The number of fields in the longest header line; 0 without one. One pass over the headers alone."""
    width = F.max(field_count(clean_text(F.col("line"), F.col("line_no"))))
    return lines.where(F.col("line_no") == 1).agg(width.alias("width")).first().width or 0


def classified_lines(lines: DataFrame, latest_only: bool = True, kinds: list[str] | None = None) -> DataFrame:
    """Every distinct line of the chosen uploads, judged.

    Adds ``kind``, ``text`` (cleaned line), ``fields`` (its CSV fields),
    ``n_fields``, the upload's ``header`` (cleaned), ``header_fields`` and
    ``header_n``, ``is_header`` (line 1) and ``reason``: the first of 'blank',
    'field_count', 'bad_header' (labelled files whose header is not the
    declared one) and 'not_integer' (labelled lines where a non-empty integer
    field is not a 32-bit integer), or NULL when the line becomes a row.

    Per-line parsing is independent of the header, so it runs where the line
    is read; the header is parsed once per upload and joined on
    (file_name, uploaded_at).
    """
    rows = lines.select("file_name", "line_no", "line", "uploaded_at").withColumn("kind", file_kind())
    if kinds:
        rows = rows.where(F.col("kind").isin(*kinds))
    width = max(widest_header(rows), *(len(KIND_COLUMNS[k]) for k in (kinds or KIND_COLUMNS)))
    if latest_only:
        rows = rows.join(latest_uploads(rows), ["file_name", "uploaded_at"], "left_semi")
    rows = distinct_lines(rows).withColumn("text", clean_text(F.col("line"), F.col("line_no")))
    rows = rows.withColumn("fields", split_fields(F.col("text"), width)).withColumn(
        "n_fields", field_count(F.col("text")))
    int_fields = F.slice(F.col("fields"), 3, len(LABELLED_COLUMNS) - 2)
    rows = rows.withColumn("ints_ok", ~F.exists(int_fields, lambda v: v.isNotNull() & strict_int(v).isNull()))
    headers = (rows.where(F.col("line_no") == 1)
               .select("file_name", "uploaded_at", F.col("text").alias("header"),
                       F.col("fields").alias("header_fields"), F.col("n_fields").alias("header_n")))
    judged = rows.join(headers, ["file_name", "uploaded_at"], "left").withColumn(
        "is_header", F.col("line_no") == 1)
    labelled = F.col("kind") == F.lit("labelled")
    reason = (F.when(F.col("is_header"), F.lit(None).cast("string"))
              .when(F.col("text") == F.lit(""), F.lit("blank"))
              .when(F.col("n_fields") != F.coalesce(F.col("header_n"), F.lit(1)), F.lit("field_count"))
              .when(labelled & ~F.coalesce(F.col("header") == F.lit(LABELLED_HEADER), F.lit(False)),
                    F.lit("bad_header"))
              .when(labelled & ~F.col("ints_ok"), F.lit("not_integer")))
    return judged.withColumn("reason", reason)


def accepted(reason: Column | None = None) -> Column:
    """Lines that become rows: no reason, or only a non-integer field (which reads as NULL)."""
    r = F.col("reason") if reason is None else reason
    return F.coalesce(r, F.lit("row")).isin("row", "not_integer")


def bind_by_header(judged: DataFrame, columns: list[str], also: list[str] | None = None) -> DataFrame:
    """String value of each named column, found by its position in the header, and the columns ``also`` as they are."""
    values = F.col("fields")
    bound = [F.get(values, F.array_position(F.col("header_fields"), F.lit(c)).cast("int") - 1).alias(c)
             for c in columns]
    return judged.select(*bound, "file_name", "line_no", "uploaded_at", *(also or []))


_TYPE_NAMES = ["int", "bigint", "double", "string"]


def infer_types(df: DataFrame, columns: list[str]) -> dict[str, str]:
    """Spark type of each text column from its non-null values, in one pass:
    'int' if all are 32-bit integers, 'bigint' if all are integers, 'double'
    if all read as numbers, else 'string' (also when there are no values).

    Each value is ranked int < bigint < double < string and the column takes
    its widest rank: one ``max`` per column.
    """
    ranks = []
    for c in columns:
        v = F.col(c)
        rank = (F.when(v.isNull(), F.lit(None))
                .when(strict_int(v).isNotNull(), F.lit(0))
                .when(strict_long(v).isNotNull(), F.lit(1))
                .when(v.try_cast("double").isNotNull(), F.lit(2))
                .otherwise(F.lit(3)))
        ranks.append(F.max(rank).alias(c))
    row = df.agg(*ranks).first().asDict()
    return {c: "string" if row[c] is None else _TYPE_NAMES[row[c]] for c in columns}


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to the given types (integers strictly)."""
    out = []
    for c in df.columns:
        t = types.get(c)
        if t == "int":
            out.append(strict_int(F.col(c)).alias(c))
        elif t == "bigint":
            out.append(strict_long(F.col(c)).alias(c))
        elif t == "double":
            out.append(F.col(c).try_cast("double").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def scan_by_header(lines: DataFrame, kind: str, types: dict[str, str] | None = None,
                   latest_only: bool = True, keep_uploaded_at: bool = False, keep_rejected: bool = False) -> DataFrame:
    """Rows of the ``kind`` files with columns bound by header name.

    Blank lines and lines whose field count differs from the header's are
    left out. Column types are inferred from the kept lines unless ``types``
    are given (inference is one extra aggregate pass, like ``inferSchema``).

    With ``keep_rejected`` the lines left out are there too, so that one parse
    serves both: they have a ``reason`` and their ``line``, which are NULL in
    the rows, and no meaning in the named columns.
    """
    columns = KIND_COLUMNS[kind]
    judged = classified_lines(lines, latest_only=latest_only, kinds=[kind])
    is_row, rejected = ~F.col("is_header"), F.col("reason").isNotNull()
    rows, about = judged.where(is_row & ~rejected), []
    types = types or infer_types(bind_by_header(rows, columns), columns)
    if keep_rejected:
        rows = judged.where(is_row | rejected).withColumn("line", F.when(rejected, F.col("line")))
        about = ["kind", "reason", "line"]
    typed = cast_columns(bind_by_header(rows, columns, about), types)
    extra = ["file_name", "line_no"] + (["uploaded_at"] if keep_uploaded_at else [])
    return typed.select(*columns, *extra, *about)


def scan_by_position(lines: DataFrame, schema: T.StructType = LABELLED_SCHEMA, kind: str = "labelled",
                     strict: bool = False) -> DataFrame:
    """Rows of the ``kind`` files with ``schema`` bound by position.

    The header is skipped and its names ignored, so a file whose columns come
    in another order lands in the wrong columns. Short lines are padded with
    NULLs and extra fields dropped; an integer field that is not a 32-bit
    integer becomes NULL. With ``strict``, files whose header is not the
    schema's names and lines with the wrong field count give no rows.
    """
    judged = classified_lines(lines, kinds=[kind])
    rows = judged.where(~F.col("is_header") & (F.col("text") != F.lit("")))
    if strict:
        rows = rows.where(accepted() & (F.col("header") == F.lit(",".join(schema.names))))
    values = F.col("fields")
    out = []
    for i, f in enumerate(schema.fields):
        v = values[i]
        if isinstance(f.dataType, T.IntegerType):
            v = strict_int(v)
        elif isinstance(f.dataType, T.LongType):
            v = strict_long(v)
        elif not isinstance(f.dataType, T.StringType):
            v = v.try_cast(f.dataType)
        out.append(v.alias(f.name))
    return rows.select(*out, "file_name", "line_no")


def quarantine(lines: DataFrame) -> DataFrame:
    """Every non-header line of the current files that cannot become a row, with its reason."""
    judged = classified_lines(lines)
    return judged.where(F.col("reason").isNotNull()).select("file_name", "line_no", "kind", "reason", "line")


def manifest(lines: DataFrame) -> DataFrame:
    """One row per file: kind, latest arrival, number of uploads, the date in
    its name, days late, lines read and rows accepted or rejected."""
    uploads = lines.groupBy("file_name").agg(F.count_distinct("uploaded_at").alias("uploads"))
    judged = classified_lines(lines)
    per_file = judged.groupBy("file_name", "kind", "uploaded_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("is_header") & accepted()).alias("data_rows"))
    batch_date = F.to_date(F.regexp_extract("file_name", r"_([0-9]{8})_", 1), "yyyyMMdd")
    return (per_file.join(uploads, "file_name")
            .select("file_name", "kind", "uploaded_at", "uploads", batch_date.alias("batch_date"),
                    F.datediff(utc_date("uploaded_at"), batch_date).alias("late_days"),
                    "lines", "data_rows", (F.col("lines") - 1 - F.col("data_rows")).alias("rejected")))
