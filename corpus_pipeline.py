"""From raw documents to tokens: drop toxic, repeated and contaminated documents, mask personal data, encode.

Each stage takes the documents that the one before it has kept. All but the
last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.llm import byte_pairs, decontamination, jobs, near_duplicates, personal_data, scratch, toxicity
from tabfit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are less likely toxic than not, as the labels teach it."""
    model = jobs.taught_by_labels(docs, read_table(spark, data_dir, "labels"))
    # The other columns travel in a struct, so that none clashes with the score; the text goes along once.
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    scored = toxicity.score_toxicity(docs.select(others, "text"), model).filter(F.col("score") < 0.5)
    return scored.select(*[F.col("text") if c == "text" else F.col("others").getField(c).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that benchmark texts make up less than a twentieth of."""
    return decontamination.without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and what reveals it; the number of characters follows."""
    clean = personal_data.without_personal_data(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each text's token ids, and whether they decode to the text again."""
    return byte_pairs.encode_exactly(docs, byte_pairs.read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("byte-level tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table of documents; each result is written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.written(stage(spark, docs, data_dir))
    return docs
