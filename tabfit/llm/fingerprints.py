"""Document fingerprints by winnowing.

Every few words in a row give a hash; of each window of hashes the least is
kept, the rightmost where several are equal. Texts that share a long enough
passage so share a fingerprint for certain, and its place in each. All of it is
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

#: A shared passage of WORDS + WINDOW - 1 words has a common fingerprint.
WORDS, WINDOW = 3, 6
#: A word of up to 20 letters or digits (a longer run is cut), or one character of a script that has no spaces.
TOKEN = r"[\p{L}\p{N}&&[\x00-\x{2E7F}]]{1,20}+|[\x{2E80}-\x{10FFFF}]"
#: Hashes have so many bits; beside them, in one number, stands the place.
_PLACE_BITS, _PLACES = 32, (1 << 32) - 1


def winnow(text: Column) -> Column:
    """The kept hashes with their places: an array of numbers, in the order of the text.

    ``fingerprint_hashes`` and ``fingerprint_places`` take them apart. A text of
    fewer words is hashed as one; one without letters or digits by itself; a null
    or empty text has none.
    """
    tokens = F.transform(F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0)), lambda t: F.xxhash64(t))
    # Each step's array is bound by a lambda, so that it is computed once.
    steps = F.array(tokens)
    for step in (lambda t: F.when(F.size(t) > 0, t).otherwise(F.array(F.xxhash64(text))), _grams, _least):
        steps = F.transform(steps, step)
    return F.when(F.length(text) > 0, steps[0]).otherwise(F.array().cast("array<bigint>"))


def _grams(t: Column) -> Column:
    last = F.greatest(F.lit(0), F.size(t) - WORDS)
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.shiftleft(
        F.xxhash64(*[F.get(t, i + j) for j in range(WORDS)]).bitwiseAND(0x7FFFFFFF), _PLACE_BITS) + (F.lit(_PLACES) - i))


def _least(h: Column) -> Column:
    last = F.greatest(F.lit(0), F.size(h) - WINDOW)
    return F.array_distinct(F.transform(F.sequence(F.lit(0), last), lambda i: F.least(*[F.get(h, i + j) for j in range(WINDOW)])))


def fingerprint_hashes(kept: Column) -> Column:
    return F.transform(kept, lambda x: F.shiftright(x, _PLACE_BITS).cast("int"))


def fingerprint_places(kept: Column) -> Column:
    """For each hash the number of words before it."""
    return F.transform(kept, lambda x: (F.lit(_PLACES) - x.bitwiseAND(_PLACES)).cast("long"))


def likeness(a: Column, b: Column) -> Column:
    """The part of the distinct hashes that two fingerprints have in common: 0 to 1; 0 where both are empty."""
    both = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))
    return F.when(both > 0, 2.0 * F.size(F.array_intersect(a, b)) / both).otherwise(0.0)


def _range_starts(df: DataFrame, key: str) -> list:
    """Keys that part the rows into ranges of about equal size, the least key first: some for each shuffle partition."""
    parts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = [i / parts for i in range(parts)]
    least, starts = df.agg(F.min(key), F.percentile_approx(key, points, 20 * parts)).first()
    return [] if least is None else sorted({least, *starts})


def with_following(docs: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """The rows of documents in ranges of doc_id, and a window in which the next row is the document that follows.

    The first document of each range also visits the range before it, that of
    the first range the last one, so that each text is shuffled once and every
    range is worked on by itself. Visitors have ``visits`` set.
    """
    starts = _range_starts(docs, "doc_id")
    if not starts:  # without ids nothing follows
        starts = [0]
    own = F.size(F.filter(F.array(*map(F.lit, starts)), lambda start: start <= F.col("doc_id")))
    alone = -1 - F.pmod(F.xxhash64("text"), F.lit(4096)).cast("int")
    rows = docs.withColumns({"range": F.coalesce(F.when(F.col("doc_id").isNotNull(), own), alone), "visits": F.lit(False)})
    before = F.when(F.col("range") == 1, len(starts)).otherwise(F.col("range") - 1)
    visitors = rows.filter(F.col("doc_id").isin(starts)).withColumns({"range": before, "visits": F.lit(True)})
    return rows.union(visitors), Window.partitionBy("range").orderBy("visits", "doc_id", F.xxhash64("text"))


def compare_with_following(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, and the same text with its last quarter taken over from the document that follows.

    ``docs``: doc_id and text. The document that follows has the next larger
    doc_id, or else the smallest; rows with the same id follow each other. A row
    without an id is followed by nothing. Returns doc_id, n_chars, the edited
    text, ``kept``, ``edited_kept`` and ``following_kept`` (fingerprints with
    places).
    """
    rows, order = with_following(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    has_id = F.col("doc_id").isNotNull()
    size = F.length("text")
    quarter = F.floor(size / 4).cast("int")
    next_text = F.coalesce(F.when(has_id, F.lead("text").over(order)), F.lit(""))
    rows = rows.withColumns({"next_text": next_text, "kept": winnow(F.col("text"))})
    none = F.array().cast("array<bigint>")
    rows = rows.withColumn("following_kept", F.coalesce(F.when(has_id, F.lead("kept").over(order)), none)).filter(~F.col("visits"))
    edited = F.concat(F.substring("text", F.lit(1), size - quarter), F.substring("next_text", F.lit(1), quarter))
    return rows.select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "kept", "following_kept").withColumn(
        "edited_kept", winnow(F.col("edited")))
