"""Turn raw documents into training tokens: quality filtering, line and document deduplication, mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables. All but
the last preserve the schema of ``docs``. Null text is treated as empty, other columns pass through unchanged, and
empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm import quality_rules, recipe
from saldo.llm.corpus import text_update_columns, stage_and_free_shuffle, unpack_row
from saldo.llm.jaccard_join import JaccardJoin
from saldo.llm.mixing import mix_sources
from saldo.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base rule (including empty documents) or a threshold calibrated on ``labels``."""
    metrics_df = quality_rules.measure(
        docs.select("doc_id", "lang", "text"), keep_text=False
    )
    return quality_rules.filter_passing_docs(
        docs,
        quality_rules.calibrate_thresholds(
            metrics_df, recipe.read_table(spark, sf_dir, "labels")
        ),
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, then drop documents that are left blank."""
    deduped_df = recipe.LINE_DEDUP.remove_later_matches(
        _wrap_rows(docs, "doc_id", "text")
    )
    return unpack_row(
        deduped_df.where(deduped_df.text.rlike(r"\S")),
        **text_update_columns(docs, deduped_df.text),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, and deduplicate identical rows."""
    return JaccardJoin().keep_first(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the production data mixture. A document appears once for each epoch it is sampled in."""
    domain_df = _wrap_rows(docs, "doc_id", "text", "lang", "source").withColumn(
        "domain", recipe.source_to_domain(F.col("source"))
    )
    return unpack_row(mix_sources(domain_df, recipe.MIXTURE), text=F.col("text"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids``, ``n_tokens`` and the SHA-256 hash of the decoded text."""
    encoded_df = recipe.load_codec().encode(docs, round_trip=True)
    return encoded_df.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to the shared directory for the next stage to read."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    previous = None
    for name, stage in STAGES:
        result = stage_and_free_shuffle(stage(spark, docs, sf_dir), name)
        if previous:
            previous.discard()
        docs, previous = result.rows, result
    return docs


def _wrap_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and pack the row, with its text blanked, into a ``row`` struct to avoid name collisions."""
    return docs.select(
        *columns, F.struct("*").withField("text", F.lit("")).alias("row")
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
