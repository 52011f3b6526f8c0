"""Jobs that run each operator on the full tables of a corpus folder with our standard settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    lit,
    size,
)

from tracklake.llm.corpus import is_held_out, read_table
from tracklake.llm.decontamination import flag_contaminated
from tracklake.llm.html_text import extract_text
from tracklake.llm.jaccard_join import near_duplicate_groups
from tracklake.llm.language_id import identify_languages, train_language_model
from tracklake.llm.license_templates import CORE_PHRASES
from tracklake.llm.licenses import scan_licenses
from tracklake.llm.lm_scoring import score_documents
from tracklake.llm.mixing import mix_sources
from tracklake.llm.quality import classify_quality, get_trusted_ids
from tracklake.llm.token_output import read_token_records, write_token_records
from tracklake.llm.vector_search import exact_top_k, to_fixed_point
from tracklake.sources.scratch import TemporaryFolder


def attention_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's log10 probability under models trained on 90% of the corpus."""
    scores = score_documents(
        read_table(spark, source, "documents"), trains=~is_held_out(10)
    )
    metric_columns = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
        "perplexity",
    ]
    return scores.select("doc_id", is_held_out(10).alias("held_out"), *metric_columns)


def license_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's licenses, best match score and core phrase positions."""

    def format_labels(spans: Column) -> Column:
        return array_join(array_sort(array_distinct(spans["label"])), ",")

    core_spans = F.filter("spans", lambda span: span["template"] < len(CORE_PHRASES))
    return scan_licenses(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_words",
        size(core_spans).cast("bigint").alias("n_base"),
        array_min(core_spans["first_word"]).alias("first_word"),
        array_max(core_spans["first_word"]).alias("last_word"),
        format_labels(core_spans).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("score"),
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th embedding, with vectors quantized to 1/64."""
    vectors = read_table(spark, source, "embeddings").select(
        "vec_id", to_fixed_point("embedding", 64).alias("vector")
    )
    return exact_top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    groups = near_duplicate_groups(
        read_table(spark, source, "documents"), shingle_words=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's perplexity, the thresholds for its language, and whether to keep it."""
    trusted_ids = get_trusted_ids(read_table(spark, source, "labels"))
    return classify_quality(read_table(spark, source, "documents"), trusted_ids).drop(
        "key"
    )


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the benchmark items found in each document."""
    return flag_contaminated(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix weighted by :func:`build_cyclic_weights`."""
    docs = read_table(spark, source, "documents")
    mix = mix_sources(docs, build_cyclic_weights(docs))
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_records(spark: SparkSession, source: str) -> DataFrame:
    """Run a trial export of all documents to a temporary folder. See :func:`export_tokens`."""
    return export_tokens(
        read_table(spark, source, "documents"), TemporaryFolder(spark).path
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the title and visible text of each web page."""
    return extract_text(read_table(spark, source, "pages"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the corpus."""
    docs = read_table(spark, source, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.where(~is_held_out(5)))
    )
    return predictions.select(
        "doc_id", is_held_out(5).alias("held_out"), "lang_pred", "score"
    )


def build_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    row_number = F.row_number().over(Window.orderBy(asc_nulls_last("source")))
    return (
        docs.select("source").distinct().withColumn("weight", (row_number - 1) % 3 + 1)
    )


def export_tokens(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write the documents as token records, then read back each record's location, length and checksum."""
    write_token_records(docs, output_dir)
    records = read_token_records(docs.sparkSession, output_dir)
    return records.select(
        "doc_id",
        "start",
        "n_tokens",
        crc32("ids").alias("ids_crc32"),
        "shard",
        "record",
    )


JOBS = {
    job.__name__: job
    for job in (
        attention_scores,
        license_report,
        nearest_vectors,
        near_duplicates,
        quality_report,
        contamination_report,
        source_mix,
        token_records,
        page_texts,
        document_languages,
    )
}
