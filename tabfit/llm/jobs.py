"""Jobs over the text tables: each takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabfit.llm.byte_pairs import decode_tokens, encode_texts, read_ranks
from tabfit.llm.collocations import top_phrases
from tabfit.llm.decontamination import contamination_report
from tabfit.llm.extraction import extract_main_text
from tabfit.llm.fingerprints import compare_with_following, fingerprint_hashes, likeness
from tabfit.llm.language import identify_language, train_language_models
from tabfit.llm.near_duplicates import near_duplicate_components
from tabfit.llm.personal_data import KINDS, find_personal_data
from tabfit.llm.repeated_passages import without_repeated_passages
from tabfit.llm.samples import fold, hashed_sample
from tabfit.llm.sharding import kd_shards
from tabfit.llm.toxicity import TRAIN_ROWS, SentenceModel, score_toxicity, train_sentence_model
from tabfit.llm.url_filter import Rule, judge_urls
from tabfit.llm.whitening import fit_whitening, identity_error, usable_vectors, whiten
from tabfit.sources.tables import read_table

#: Whole domains and sections of sites that are always taken, or never.
URL_RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    return contamination_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the bytes they decode to."""
    ranks = read_ranks(tokenizer_dir)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = decode_tokens(encode_texts(docs, ranks).drop("text"), ranks)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, by models of the languages that three quarters of the documents name."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    models = train_language_models(docs.filter(~held_out))
    found = identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), models)
    return found.select("doc_id", "held_out", F.col("language").alias("lang_pred"), "score", "rejected")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, as four fifths of the labels teach it, and how many of its sentences are."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    scored = score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), toxicity_model(spark, data_dir))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
                         F.size("offending").alias("n_offending"))


def toxicity_model(spark: SparkSession, data_dir: str) -> SentenceModel:
    """The sentence model that the labels outside the held-out fold teach."""
    return taught_by_labels(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def taught_by_labels(docs: DataFrame, labels: DataFrame) -> SentenceModel:
    """The sentence model that these documents' labels teach, but for one fold in five."""
    known = labels.filter(fold("doc_id", 5) != 0).groupBy("doc_id").agg(F.max("toxic").alias("toxic")).filter("toxic in (0, 1)")
    share = known.agg(F.avg("toxic")).first()[0]
    # Only about TRAIN_ROWS labels of each kind are left, so the documents needn't be shuffled to meet them.
    known = F.broadcast(hashed_sample(known, "doc_id", "toxic", TRAIN_ROWS))
    return train_sentence_model(docs.select("doc_id", "text").join(known, "doc_id"), share)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data every document holds, and where."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("base", lambda m: m["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("base").cast("binary"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"].cast("string"), m["stop"].cast("string"))), ",")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take each page, by its URL."""
    judged = judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "likeness")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next document's are."""
    rows = compare_with_following(read_table(spark, data_dir, "documents"))
    hashes = {name: fingerprint_hashes(F.col(name)) for name in ("kept", "edited_kept", "following_kept")}
    rows = rows.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), *[h.alias(n) for n, h in hashes.items()])
    written = [F.array_join(F.transform(name, lambda h: F.lower(F.hex(h))), " ").alias(alias)
               for name, alias in (("kept", "fingerprint"), ("edited_kept", "edited_fingerprint"))]
    return rows.select("doc_id", "n_chars", "edited_sha256", *written, likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
                       likeness(F.col("kept"), F.col("following_kept")).alias("near_next"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """A shard and a place in it for every document, the shards of nearly equal size, equal texts together."""
    docs = read_table(spark, data_dir, "documents")
    size, chars = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1, F.coalesce(F.length("text"), F.lit(0)) + 1
    rows = docs.select("doc_id", size.alias("weight"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                       F.xxhash64("text").alias("group"), F.log2(size).alias("log_size"), (size / chars).alias("bytes_per_character"))
    return kd_shards(rows, ["log_size", "bytes_per_character"], shards).select(
        "doc_id", F.col("weight").alias("size"), "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        "slot", F.lit(None).cast("int").alias("grown_shard"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on the principal axes of all, each axis with unit variance: one row for each embedding and axis."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    fit = fit_whitening(vectors)
    error = 0.0 if fit is None else identity_error(vectors, fit)
    rows = whiten(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*[F.lit(float(x)) for x in ([] if fit is None else fit.explained)]).cast("array<double>")
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(0 if fit is None else fit.n).cast("long").alias("n"), "deviation",
                       "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document stand in a passage that came earlier, and a digest of the others."""
    kept = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def phrases_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return top_phrases(read_table(spark, data_dir, "documents").select("text", "lang"))
