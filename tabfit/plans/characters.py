"""Jobs that compare characters with one another: types, the strongest, traits that go together, and measures that the others suggest."""

from __future__ import annotations

import math
import uuid

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabfit.operators.effects import with_two_way_estimate
from tabfit.operators.features import assembler, non_null
from tabfit.operators.unsurpassed import unsurpassed_rows
from tabfit.plans.stats import SCORES
from tabfit.session import table_root
from tabfit.sources.tables import read_table

#: Starts of the search for groups; the division with the least squared distances is taken.
STARTS = 3
#: Width of the cells that the search begins with: 46,656 at most for six scores from 0 to 100.
CELL = 20
#: No centre moves further in the last pass; and so many passes at most.
LAST_MOVE, MOST_PASSES = 0.1, 40


def _first_centres(rows: DataFrame, columns: list[str], k: int, starts: int) -> list[list[float]]:
    """Centres of ``k`` groups of cells, each cell weighing as much as its rows; of distinct rows instead where few cells are filled."""
    means = [F.avg(c).alias(f"mean_{c}") for c in columns]
    for by in ([F.floor(F.col(c) / CELL) for c in columns], columns):
        counted = rows.groupBy(*by).agg(F.count("*").alias("n"), *means)
        cells = assembler([f"mean_{c}" for c in columns]).transform(counted).select("features", "n").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if by is not columns and cells.count() < 100 * k:
                continue
            few = cells.limit(k + 1).collect()
            if len(few) <= k:
                return sorted(r.features.toArray().tolist() for r in few)
            models = [KMeans(k=k, seed=seed, maxIter=MOST_PASSES, tol=LAST_MOVE, weightCol="n").fit(cells) for seed in range(starts)]
            return [c.tolist() for c in min(models, key=lambda model: model.summary.trainingCost).clusterCenters()]
        finally:
            cells.unpersist()
    return []


def _nearest(columns: list[str], centres: list[list[float]]) -> Column:
    """The number of the nearest centre."""
    apart = [sum(((F.col(c) - x) * (F.col(c) - x) for c, x in zip(columns, centre)), F.lit(0.0)) for centre in centres]
    return F.array_min(F.array(*[F.struct(d.alias("apart"), F.lit(i).alias("at")) for i, d in enumerate(apart)]))["at"]


def score_groups(rows: DataFrame, columns: list[str], k: int, starts: int = STARTS) -> DataFrame:
    """Divide rows into ``k`` groups by k-means; adds ``archetype``.

    The search begins with cells of the score space, whose number does not grow
    with the rows. From the best centres found there, passes over all rows move
    each centre to its rows' mean until they rest. No pass shuffles rows. Fewer
    distinct rows than ``k`` are a group each.
    """
    centres = _first_centres(rows, columns, k, starts)
    if not centres:
        return rows.withColumn("archetype", F.lit(None).cast("int"))
    for _ in range(MOST_PASSES):
        means = rows.groupBy(_nearest(columns, centres).alias("at")).agg(*[F.avg(c) for c in columns]).collect()
        moved = {r["at"]: [float(x) for x in r[1:]] for r in means}
        rest = all(math.dist(centres[at], centre) <= LAST_MOVE for at, centre in moved.items())
        centres = [moved.get(at, centre) for at, centre in enumerate(centres)]
        if rest:
            break
    return rows.withColumn("archetype", _nearest(columns, centres))


def character_archetypes(spark: SparkSession, data_dir: str, k: int = 5, path: str | None = None) -> DataFrame:
    """Every character with six scores, its type among ``k``, and its distance from that type's mean scores.

    Writes one row for each type, its rows and mean scores, as a table at
    ``path`` (a new folder if None).
    """
    path = path or f"{table_root(spark)}/tabfit/archetypes/{uuid.uuid4().hex}"
    rows = read_table(spark, data_dir, "char_stats").where(non_null(*SCORES)).select("name", *SCORES)
    grouped = score_groups(rows, SCORES, k)
    means = [F.avg(s).alias(f"mean_{s}") for s in SCORES]
    grouped.groupBy("archetype").agg(F.count("*").alias("rows"), *means).coalesce(1).write.parquet(path)
    described = spark.read.parquet(path)
    apart = F.sqrt(sum(((F.col(s) - F.col(f"mean_{s}")) * (F.col(s) - F.col(f"mean_{s}")) for s in SCORES), F.lit(0.0)))
    return grouped.join(F.broadcast(described), "archetype").select("name", *SCORES, "archetype", apart.alias("distance"))  # k rows


def strongest_characters_per_publisher(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` strongest characters of every publisher, by the best sum of their six scores; all that tie for the last place.

    Both tables are reduced to one row per name (and publisher) before they
    meet. Spark cuts each task's rows to a publisher's first ``k`` ranks before
    it shuffles them by publisher, so a huge one sends no more than others.
    """
    total = sum((F.col(s) for s in SCORES[1:]), F.col(SCORES[0]))
    strength = read_table(spark, data_dir, "char_stats").where(non_null("name", *SCORES)).groupBy("name").agg(F.max(total).alias("strength_total"))
    named = read_table(spark, data_dir, "char_info").where(non_null("publisher", "name")).select("publisher", "name").distinct()
    rank = F.rank().over(Window.partitionBy("publisher").orderBy(F.desc("strength_total")))
    return named.join(strength, "name").withColumn("rank", rank).where(F.col("rank") <= k).select("publisher", "rank", "name", "strength_total")


STRONGEST_CHARACTERS_PER_PUBLISHER_SQL = f"""
WITH s AS (SELECT name, max({' + '.join(SCORES)}) AS strength_total FROM char_stats
           WHERE {' AND '.join(f'{s} IS NOT NULL' for s in SCORES)} GROUP BY name),
p AS (SELECT DISTINCT publisher, name FROM char_info WHERE publisher IS NOT NULL AND name IS NOT NULL)
SELECT publisher, CAST(rank() OVER (PARTITION BY publisher ORDER BY strength_total DESC) AS INTEGER) AS rank, name, strength_total
FROM p JOIN s USING (name) QUALIFY rank <= 10
"""

TRAITS = ["alignment", "gender", "eye_color", "race", "hair_color", "publisher", "skin_color"]


def frequent_combinations(rows: DataFrame, columns: list[str], percent: int = 1) -> DataFrame:
    """Combinations of two or more values of different columns that at least ``percent`` of all rows hold.

    Adds ``n``, ``share`` and ``lift``, the share over that expected by chance.
    Only frequent values can be part of one, at most 100 / ``percent`` a
    column. With the others left out, few distinct rows remain, and only these
    are counted for every set of columns.
    """
    total = rows.count()
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])).alias("trait")
    single = rows.select(each).select("trait.*").where(F.col("value") != "-").groupBy("column", "value").agg(F.count("*").alias("n"))
    frequent: dict[str, dict[str, int]] = {c: {} for c in columns}
    for r in single.where(100 * F.col("n") >= percent * total).collect():
        frequent[r.column][r.value] = r.n
    kept = [F.when(F.col(c).isin(list(frequent[c])), F.col(c)).alias(c) for c in columns]
    counted = rows.select(*kept).groupBy(*columns).agg(F.count("*").alias("n"))
    combined = counted.cube(*columns).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    # A column is null where it is left out of the set, and nowhere else.
    nulls = sum((F.col(c).isNull().cast("bigint") * 2 ** (len(columns) - 1 - i) for i, c in enumerate(columns)), F.lit(0))
    parts = sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))
    found = combined.where((F.col("left_out") == nulls) & (parts >= 2) & (100 * F.col("n") >= percent * total))
    chance = F.lit(1.0)
    for c in columns:
        if frequent[c]:
            shares = F.create_map(*[F.lit(x) for value, n in frequent[c].items() for x in (value, n / total)])
            chance = chance * F.coalesce(shares[F.col(c)], F.lit(1.0))
    share = F.col("n") / F.lit(float(total))
    return found.select(*columns, "n", share.alias("share"), (share / chance).alias("lift"))


def common_trait_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every combination of traits that at least 1% of the characters share, and how far it exceeds chance."""
    return frequent_combinations(read_table(spark, data_dir, "char_info").select(*TRAITS), TRAITS)


COMMON_TRAIT_COMBINATIONS_SQL = f"""
WITH t AS (SELECT {', '.join(f"nullif({c}, '-') AS {c}" for c in TRAITS)} FROM char_info),
total AS (SELECT count(*) AS rows FROM t),
c AS (SELECT {', '.join(TRAITS)}, count(*) AS n, {', '.join(f'GROUPING({c}) AS no_{c}' for c in TRAITS)}
      FROM t GROUP BY CUBE ({', '.join(TRAITS)})),
k AS (SELECT * FROM c WHERE {' AND '.join(f'(no_{c} = 1) = ({c} IS NULL)' for c in TRAITS)})
SELECT {', '.join(f'k.{c}' for c in TRAITS)}, k.n, k.n / rows AS share,
       k.n / rows / ({' * '.join(f'coalesce(s_{c}.n / rows, 1)' for c in TRAITS)}) AS lift
FROM k CROSS JOIN total
{' '.join(f"LEFT JOIN (SELECT {c}, count(*) AS n FROM t GROUP BY {c}) s_{c} ON s_{c}.{c} = k.{c}" for c in TRAITS)}
WHERE 100 * k.n >= rows AND {' + '.join(f'(1 - no_{c})' for c in TRAITS)} >= 2
"""


def unknown_measure_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The characters whose height or weight is unknown, with estimates from gender and race.

    The logarithm of each measure is fitted over all characters with a known,
    positive one. An estimate is null where the known rows don't determine it.
    """
    rows = read_table(spark, data_dir, "char_info").select("id", "name", "gender", "race", "height", "weight")
    unknown = {m: ~F.coalesce(F.col(m) > 0, F.lit(False)) for m in ("height", "weight")}
    for m in unknown:
        rows = with_two_way_estimate(rows, F.when(~unknown[m], F.log(m)), "gender", "race", f"log_{m}")
    values = [F.when(unknown[m], F.exp(f"log_{m}")).otherwise(F.col(m)).alias(m) for m in unknown]
    return rows.where(unknown["height"] | unknown["weight"]).select("id", "name", "gender", "race", *values, *[u.alias(f"{m}_estimated") for m, u in unknown.items()])


def unsurpassed_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The characters that no other surpasses: nobody is at least as good in all six scores and better in one."""
    rows = read_table(spark, data_dir, "char_stats").where(non_null(*SCORES)).select("name", *SCORES).distinct()
    return rows.join(unsurpassed_rows(rows, SCORES), SCORES, "left_semi").select("name", *SCORES)


UNSURPASSED_CHARACTERS_SQL = f"""
WITH s AS (SELECT DISTINCT {', '.join(SCORES)}, {' + '.join(SCORES)} AS total FROM char_stats
           WHERE {' AND '.join(f'{s} IS NOT NULL' for s in SCORES)}),
best AS (SELECT * FROM s a WHERE NOT EXISTS (
    SELECT 1 FROM s b WHERE b.total > a.total AND {' AND '.join(f'b.{s} >= a.{s}' for s in SCORES)}))
SELECT DISTINCT name, {', '.join(SCORES)} FROM char_stats JOIN best USING ({', '.join(SCORES)})
"""
