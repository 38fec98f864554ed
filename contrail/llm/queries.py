"""Jobs over the tables of one folder: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import near_duplicates as duplicates
from contrail.llm import (
    filter_audit,
    lattice_duplicates,
    page_text,
    pseudonyms,
    quality_votes,
    secret_scan,
    segmentations,
    sequence_packing,
    toxicity,
    unigram_counts,
    vector_search,
    whitening,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Documents whose labels are kept for evaluation: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; ``predicted`` is 1 from a score of 0.3 on."""
    docs = _table(spark, folder, "documents")
    classifier = toxicity.fitted(docs, _table(spark, folder, "labels"), ~held_out())
    scored = toxicity.toxicity(docs, classifier)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 85 % of their runs of five words."""
    return duplicates.near_duplicates(_table(spark, folder, "documents"), percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and decide by weighted votes of the quality rules which to keep."""
    return quality_votes.quality(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "good_probability",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find secrets in every document; the counts and the digest cover those in plain sight."""
    found = secret_scan.secrets(_table(spark, folder, "documents"))
    plain = F.filter("secrets", lambda s: ~s["layered"])
    in_order = F.array_sort(
        F.transform("secrets", lambda s: F.struct(
            s["start"].alias("start"),
            F.array_position(F.lit(list(secret_scan.KINDS)), s["kind"]).alias("place"),
            s["end"].alias("end"), s["kind"].alias("kind"),
        ))
    )
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *(count(kind) for kind in secret_scan.KINDS),
        F.sha2(written(plain), 256).alias("base_sha256"), written(in_order).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return sequence_packing.packed(_table(spark, folder, "documents"))


def pseudonymised_documents(spark: SparkSession, folder: str, key: str = "contrail") -> DataFrame:
    """Replace personal data in every document by keyed pseudonyms of the same format."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymised(docs, key)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of every document under a unigram vocabulary."""
    return unigram_counts.counted_tokens(_table(spark, folder, "documents"))


def segmentation_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Draw three different segmentations of every document's whole text."""
    return segmentations.sampled_segmentations(_table(spark, folder, "documents"), key=("doc_id",))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article of every web page."""
    texts = page_text.main_text(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings: one row for each vector and component, that with the most variance first."""
    vectors = _table(spark, folder, "embeddings")
    fit = whitening.fitted(vectors, components=16)
    explained = F.get(F.array(*map(F.lit, fit.explained)).cast("array<double>"), F.col("place"))
    rows = whitening.whitened(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened", explained.alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )


def filter_audit_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from every source, in every order of the filters."""
    return filter_audit.filter_interactions(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings of one label with a cosine of 0.93 or more."""
    return lattice_duplicates.near_duplicate_vectors(_table(spark, folder, "embeddings"), least=0.93)
