"""Production configuration for the corpus operators, shared by the predefined queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.byte_pairs import BytePairCodec
from saldo.llm.line_dedup import LineDedup
from saldo.llm.mixing import MixtureLevel, Mixture
from saldo.llm.url_filter import ALLOW, BLOCK, UrlOverride

VOCABULARY = "byte_bpe_multi_50k.tiktoken"

URL_OVERRIDES = (
    UrlOverride(ALLOW, "org", "/"),
    UrlOverride(BLOCK, "example.org", "/es/"),
    UrlOverride(BLOCK, "example.org", "/en/1"),
    UrlOverride(ALLOW, "com", "/fr/"),
    UrlOverride(BLOCK, "com", "/de/"),
)

# Use single-word shingles: most lines are so short that one changed word would alter too many longer shingles.
LINE_DEDUP = LineDedup(shingle_words=1)

# Minimum score (inclusive) for a document to be classified as good.
QUALITY_SCORE_THRESHOLD = 0.7

# Classifier features in addition to the text: the order of magnitude of the recorded length.
CLASSIFIER_METADATA = ("floor(log2(n_chars))",)

# The curated domains and their sources. All other sources map to "web".
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
}

MIXTURE = Mixture(
    levels=(
        MixtureLevel("domain", {"web": 0.5, "books": 0.25, "news": 0.25}),
        MixtureLevel(
            "lang", {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}, default=0.05
        ),
        MixtureLevel("source"),
    ),
    share=0.9,
    max_epochs=2,
    seed=1,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def source_to_domain(source: Column) -> Column:
    return F.coalesce(
        *(
            F.when(source.isin(*source_names), domain)
            for domain, source_names in DOMAIN_SOURCES.items()
        ),
        F.lit("web"),
    )


def load_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the production BPE codec from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    return BytePairCodec.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    )
