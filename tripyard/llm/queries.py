"""One job per operator: each takes (spark, tables_dir) and applies the operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import (
    infilling,
    languages,
    mixture,
    packing,
    privacy,
    quality_model,
    quality_rules,
    repeats,
    simhash,
    text_hashes,
    toxicity,
    url_templates,
)
from tripyard.llm.alignment import Aligner
from tripyard.llm.tables import hash_bucket, labelled_texts, saved

#: Labelled documents a classifier learns from, at most.
TRAINING_DOCUMENTS = 20_000
TOXIC_FROM = 0.7
GOOD_FROM = 0.3
SIMHASH_SHINGLE_WORDS = 3
SIMHASH_MAX_BITS = 2
TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
#: Bytes that must recur together before they are taken out.
REPEATED_BYTES = 200
#: Which hosts and paths to take or leave, whatever their templates say.
URL_RULES = (
    url_templates.Rule(True, "org"),
    url_templates.Rule(False, "example.org", "/es/"),
    url_templates.Rule(False, "example.org", "/en/1"),
    url_templates.Rule(True, "com", "/fr/"),
    url_templates.Rule(False, "com", "/de/"),
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures and whether it passes the quality rules."""
    return quality_rules.judged(table(spark, tables_dir, "documents")).select("doc_id", "_rules.*")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of good quality, learnt outside the held-out fifth."""
    documents = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(hash_bucket("doc_id", 5) != 0)
    model = quality_model.learn(labelled_texts(documents, labels, "quality", TRAINING_DOCUMENTS))
    return documents.select(
        "doc_id", (hash_bucket("doc_id", 5) == 0).alias("held_out"), quality_model.quality(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """The toxicity model learnt from the labels outside the held-out third."""
    labels = table(spark, tables_dir, "labels").where(hash_bucket("doc_id", 3) != 1)
    return toxicity.fit(labelled_texts(table(spark, tables_dir, "documents"), labels, "toxic", TRAINING_DOCUMENTS))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being toxic, with its toxic passages."""
    model = toxicity_model(spark, tables_dir)
    return (
        table(spark, tables_dir, "documents")
        .select("doc_id", (hash_bucket("doc_id", 3) == 1).alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("found"))
        .select(
            "doc_id",
            "held_out",
            "found.score",
            (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"),
            "found.passages",
        )
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the first document of its near-duplicate group."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), SIMHASH_SHINGLE_WORDS, SIMHASH_MAX_BITS)


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data and revealing words, as counts and spans."""
    spans = privacy.private_spans(table(spark, tables_dir, "documents"))
    return spans.select(
        "doc_id",
        *(privacy.span_count(F.col("base"), kind).alias(f"n_{kind}") for kind in privacy.PATTERNS),
        F.sha2(privacy.span_text(F.col("base")), 256).alias("base_sha256"),
        privacy.span_text(F.col("spans")).alias("spans"),
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents' order in a mixture of their sources: one row per pass over a document."""
    return mixture.mixed(table(spark, tables_dir, "documents")).select("doc_id", "source", "_place.*")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 2048: one row per piece."""
    pieces = packing.packed(table(spark, tables_dir, "documents"), f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}", END_OF_DOCUMENT)
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / packing.ID_BYTES).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to take or leave each page by its URL, with the rule or template that says so."""
    return url_templates.judged(table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES).select("page_id", "_url.*")


def text_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint against those of a half-edited copy and of the next document."""
    return text_hashes.edited_copies(table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited_text"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
        "shared_start",
    )


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page and document; a document's source stands for its host.

    Letter sequences are learnt from documents of known language outside the held-out fifth.
    """
    documents, pages = table(spark, tables_dir, "documents"), table(spark, tables_dir, "pages")
    labels = documents.where(hash_bucket("doc_id", 5) != 0)
    known, letters = languages.language_tables(labelled_texts(documents, labels, "lang", TRAINING_DOCUMENTS))
    html = F.coalesce("html", F.lit(""))
    texts = pages.select(
        F.lit(None).cast("long").alias("doc_id"),
        "page_id",
        languages.page_text(html).alias("text"),
        url_templates.host_of(F.col("url")).alias("host"),
        languages.declared_language(html).alias("declared"),
    ).unionByName(
        documents.select(
            "doc_id", F.lit(None).cast("long").alias("page_id"), "text", F.col("source").alias("host"), F.lit(None).cast("string").alias("declared")
        )
    )
    return languages.identified(texts, known, letters)


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens fall together in every document, and how usual its links are in the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    aligner = Aligner(f"{folder}/{TOKENIZER}", f"{folder}/{PIECE_TOKENIZER}")
    aligned = aligner.aligned(table(spark, tables_dir, "documents").select("doc_id", "text"))
    texts = F.col("_aligned.groups")
    documents = saved(
        aligned.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            "_aligned.n_a",
            "_aligned.n_b",
            "_aligned.links",
            F.when(texts == "", "").otherwise(F.sha2(texts, 256)).alias("groups_sha256"),
        ),
        "token-links",
    )
    n_links = F.octet_length("links").cast("long") / 4
    return documents.select(
        "doc_id",
        "n_a",
        "n_b",
        n_links.cast("long").alias("n_groups"),
        n_links.cast("long").alias("n_links"),
        aligner.link_counts(documents).of(F.col("links")).alias("usual"),
        "groups_sha256",
    ).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "usual.*", "groups_sha256")


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, by digest, and the digest of the text rebuilt from it."""
    text, form = F.col("_infill.text"), F.col("_infill.form")
    return infilling.infilled(table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        F.col("_infill.units").alias("n"),
        form.alias("form"),
        "_infill.prefix_chars",
        "_infill.middle_chars",
        F.sha2(text, 256).alias("output_sha256"),
        F.sha2(infilling.restored(text, form), 256).alias("restored_sha256"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when all copies of any recurring 200 bytes go, by count and digest."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = repeats.without_repeats(documents, REPEATED_BYTES, keep_first=False)
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return found.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("_repeats.kept")).cast("long").alias("n_removed"),
        F.size("_repeats.spans").cast("long").alias("n_spans"),
        F.sha2(F.col("_repeats.kept"), 256).alias("kept_sha256"),
    )
