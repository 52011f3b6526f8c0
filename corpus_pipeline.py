"""Build tokenized training data from a document corpus: filter, deduplicate, decontaminate, mix, encode.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory containing the ``labels``
and ``benchmark`` tables. Every stage except the last returns rows from its input and preserves all columns,
regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tracklake.llm.corpus import read_table
from tracklake.llm.decontamination import drop_contaminated
from tracklake.llm.jaccard_join import drop_near_duplicates
from tracklake.llm.jobs import build_cyclic_weights, export_tokens
from tracklake.llm.mixing import mix_documents
from tracklake.llm.quality import drop_low_quality, get_trusted_ids
from tracklake.operators.lineage import materialize, release
from tracklake.sources.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are perplexity outliers relative to those labelled good."""
    return drop_low_quality(docs, get_trusted_ids(read_table(spark, sf_dir, "labels")))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and near-duplicates (0.8 Jaccard on five-word shingles), keeping each group's lowest ID."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights. Documents with no words are dropped."""
    return mix_documents(docs, build_cyclic_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write one token record per row, including duplicates, to a new shared ``folder`` and return a manifest."""
    output_dir = new_scratch_path(spark, "tokens")
    return export_tokens(docs, output_dir).withColumn("folder", lit(output_dir))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_records", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, keeping each output in shared storage until the next is materialized."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
        release(previous_docs)
    return docs
