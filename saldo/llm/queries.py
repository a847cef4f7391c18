"""Predefined corpus queries. Each applies one operator to a full table in ``data_dir``.

Large outputs, such as token ids and deduplicated texts, are returned as digests to make runs easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm import quality_classifier, quality_rules, recipe, url_filter
from saldo.llm.corpus import stage_and_free_shuffle
from saldo.llm.fingerprints import BottomKSketcher, to_hex
from saldo.llm.jaccard_join import JaccardJoin
from saldo.llm.mixing import mix_sources
from saldo.llm.recipe import read_table
from saldo.llm.substring_dedup import remove_repeated_passages


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the overrides, falling back to mined rules.

    Rules are mined from all labelled pages. A page's label comes from a matching override, or otherwise from
    the ``labels`` rows with its id, where a toxic or low-quality label marks it as blocked.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").groupBy(
        F.col("doc_id").alias("page_id")
    )
    pages_with_labels = pages.join(
        labels.agg(F.expr("max(toxic = 1 OR quality = 0) AS is_bad")), "page_id", "left"
    )
    parsed_df = pages_with_labels.withColumns(
        {"host": url_filter.extract_host("url"), "path": url_filter.extract_path("url")}
    )
    override = url_filter.match_override(
        parsed_df.host, parsed_df.path, recipe.URL_OVERRIDES
    )
    labelled_df = parsed_df.withColumn(
        "blocked", F.coalesce(override.verdict == url_filter.BLOCK, "is_bad")
    )
    return url_filter.classify_urls(
        pages, url_filter.mine_rules(labelled_df), recipe.URL_OVERRIDES
    ).drop("url")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document to token ids and decode them again."""
    docs = read_table(spark, data_dir, "documents")
    return (
        recipe.load_codec(tokenizer_dir)
        .encode(docs, packed=True, round_trip=True)
        .selectExpr(
            "doc_id",
            "length(ids) DIV 4 AS n_tokens",
            "sha2(ids, 256) AS ids_sha256",
            "sha2(decoded, 256) AS decoded_sha256",
        )
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document, and return a digest of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalised_text = F.trim(F.regexp_replace("text", r"\s\s+|[\x09-\x0D]", " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bottom-k fingerprint and estimated number of distinct shingles."""
    sketcher = BottomKSketcher()
    return sketcher.fingerprint(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        to_hex("sketch").alias("fingerprint"),
        sketcher.distinct_count("sketch").alias("distinct_shingles"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and per-language cutoffs calibrated on ``labels``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    stats_df = stage_and_free_shuffle(
        quality_rules.measure(docs, keep_text=False), "structure"
    ).rows
    evaluated_df = quality_rules.apply_quality_rules(
        stats_df,
        quality_rules.calibrate_thresholds(
            stats_df, read_table(spark, data_dir, "labels")
        ),
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that have a word-level Jaccard similarity of at least 0.75 with an earlier line."""
    return recipe.LINE_DEDUP.remove_later_matches(
        read_table(spark, data_dir, "documents")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the production mixture, returning one row per document for each epoch in which it is sampled."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(
        docs.withColumn("domain", recipe.source_to_domain(docs.source)), recipe.MIXTURE
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return JaccardJoin().groups(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on the labels outside a 25% holdout set."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "n_chars")
    is_holdout = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    train_labels = read_table(spark, data_dir, "labels").where(~is_holdout)
    scored_df = quality_classifier.fit(
        docs, train_labels, recipe.CLASSIFIER_METADATA
    ).score(docs)
    predicted = (scored_df.score >= recipe.QUALITY_SCORE_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )
