"""Jobs that hold the loaded tables and the uploads together: one clean record per character, and the scores on file for each request."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabfit.functions import strip_outer_space, utc_date
from tabfit.plans import uploads as upload_jobs
from tabfit.plans.stats import SCORES
from tabfit.session import table_root
from tabfit.sources import uploads
from tabfit.sources.tables import read_table

VALUES = upload_jobs.TABLE_COLUMNS[1:]
MEASURES = ["height", "weight"]


def known(column: str) -> Column:
    """The value without outer white space; null where it stands for an unknown one: empty text, '-' or -99."""
    if column in MEASURES:
        return F.when(F.col(column) != -99, F.col(column))
    text = strip_outer_space(column)
    return F.when(~text.isin("", "-"), text)


def known_values(table: DataFrame) -> DataFrame:
    """The ids and their known values."""
    return table.select("id", *[known(c).alias(c) for c in VALUES])


def publisher_spellings(rows: DataFrame) -> DataFrame:
    """One spelling for all publishers that are equal in lower case (``publisher_key``): the one of most distinct ids, ties to the least."""
    carried = rows.where(F.col("publisher").isNotNull()).select("id", "publisher").distinct().groupBy("publisher").agg(F.count("*").alias("ids"))
    best = F.min(F.struct(-F.col("ids"), "publisher"))["publisher"]
    return carried.groupBy(F.lower("publisher").alias("publisher_key")).agg(best.alias("publisher"))


def clean_catalogue(loaded: DataFrame, uploaded: DataFrame, spellings: DataFrame) -> DataFrame:
    """One record per id of two tables with the character columns, ``uploaded`` having one row per id.

    ``spellings`` are the ``publisher_spellings`` of the known values of both.

    A column takes the uploaded value, else the one on which all loaded rows
    that know one agree. ``disputed`` names the columns left null because they
    don't. Each id's rows are reduced to the least and the greatest value of
    each column before they are shuffled, so repeated rows cost and change nothing.
    """
    loaded, uploaded = (known_values(t).withColumn("publisher", F.lower("publisher")) for t in (loaded, uploaded))
    ends = [end(c).alias(f"{name}_{c}") for c in VALUES for name, end in (("least", F.min), ("most", F.max))]
    both = loaded.groupBy("id").agg(*ends).join(uploaded, "id", "full")
    differ = {c: F.col(c).isNull() & (F.col(f"least_{c}") != F.col(f"most_{c}")) for c in VALUES}
    value = {c: F.coalesce(F.col(c), F.when(F.col(f"least_{c}") == F.col(f"most_{c}"), F.col(f"least_{c}"))) for c in VALUES}
    disputed = F.array_compact(F.array(*[F.when(differ[c], F.lit(c)) for c in VALUES]))
    records = both.select("id", *[value[c].alias("publisher_key" if c == "publisher" else c) for c in VALUES], disputed.alias("disputed"))
    return records.join(spellings, "publisher_key", "left").select("id", *VALUES, "disputed")


def character_catalogue(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge the character table with the newest info uploads into one clean record per character.

    The catalogue is written as a table at ``path`` (a new folder if None) and read back.
    """
    path = path or f"{table_root(spark)}/tabfit/catalogue/{uuid.uuid4().hex}"
    newest = upload_jobs.current_info(None, upload_jobs.info_updates(read_table(spark, data_dir, "upload_lines")))
    newest = newest.select(*[F.col(u).alias(c) for u, c in zip(uploads.INFO_COLUMNS, upload_jobs.TABLE_COLUMNS)])
    newest = newest.persist(StorageLevel.MEMORY_AND_DISK)
    loaded = read_table(spark, data_dir, "char_info")
    spellings = publisher_spellings(known_values(loaded).unionByName(known_values(newest))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Once the spellings are counted, Spark knows their size when it plans the join with them:
        # if they are few, the records stay where they are and aren't shuffled by publisher.
        spellings.count()
        return upload_jobs.write_table(clean_catalogue(loaded, newest, spellings), path)
    finally:
        spellings.unpersist()
        newest.unpersist()


def with_latest_before(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``version`` to each request: the newest version of its name at or before ``requested_at``, else null.

    ``versions`` has ``name`` and ``version``, a struct that begins with the
    time from which it holds, one for each name and time. Names are searched
    day by day: a day's requests meet that day's versions, and what held when
    the day began comes from one row for each day of a name. So a name with a
    large share of all requests is spread over its days.
    """
    since = F.col("version").getField(versions.schema["version"].dataType.names[0])
    asked = requests.where(F.col("name").isNotNull()).select("name", F.col("requested_at").alias("at"), F.struct(*requests.columns).alias("request"))
    events = asked.unionByName(versions.select("name", since.alias("at"), "version"), allowMissingColumns=True).withColumn("day", utc_date("at"))
    until_now = Window.partitionBy("name", "day").orderBy("at", F.col("request").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    days_before = Window.partitionBy("name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    began = events.groupBy("name", "day").agg(F.max("version").alias("last")).select("name", "day", F.last("last", True).over(days_before).alias("before"))
    today = events.withColumn("today", F.last("version", True).over(until_now)).where(F.col("request").isNotNull())
    found = today.join(began, ["name", "day"]).select("request.*", F.coalesce("today", "before").alias("version"))
    return found.unionByName(requests.where(F.col("name").isNull()), allowMissingColumns=True)


def request_scores_on_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every request, the scores on file for its character when it was made, and how many of the six differ from those requested."""
    requests = read_table(spark, data_dir, "score_requests").select("request_id", "name", "requested_at", *SCORES).distinct()
    types = {c: "int" for c in [*upload_jobs.STAT_SCORES, "Total"]}
    lines = uploads.scan_by_header(read_table(spark, data_dir, "upload_lines"), "stats", types=types, latest_only=False, keep_uploaded_at=True)
    line = F.struct("uploaded_at", "file_name", "line_no", "Total", *[F.col(u).alias(s) for u, s in zip(upload_jobs.STAT_SCORES, SCORES)])
    versions = lines.where(F.col("Name").isNotNull()).groupBy(F.col("Name").alias("name"), "uploaded_at").agg(F.max(line).alias("version"))
    differing = sum(((~F.col(s).eqNullSafe(F.col(f"version.{s}"))).cast("int") for s in SCORES), F.lit(0))
    return with_latest_before(requests, versions.select("name", "version")).select(
        "request_id", "name", "requested_at", F.col("version.uploaded_at").alias("on_file_since"),
        F.col("version.Total").alias("on_file_total"), F.when(F.col("version").isNotNull(), differing).alias("differing"))
