"""License detection using k-gram matching and diagonal voting.

Each word k-gram is joined by hash to its positions in the templates. An exact copy of a template puts all its
hits on one diagonal (text position minus template position), and a few inserted or deleted words shift the
later hits to a nearby diagonal. Hits are therefore counted per diagonal, neighbouring diagonals are merged
into a candidate span, and candidates with enough votes are verified word by word.

Texts are read once and never shuffled; only the hits are.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    exists,
    expr,
    get,
    greatest,
    isnull,
    lag,
    least,
    lower,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from tracklake.llm.corpus import row_key, sanitize_text
from tracklake.llm.license_templates import TEMPLATES, Template
from tracklake.operators.lineage import materialize, self_cleaning
from tracklake.sources.small_tables import create_local_df

# Any non-alphanumeric ASCII character is a word separator.
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Limits the broadcast size. All commonly used license texts combined have far fewer words than this.
MAX_TEMPLATE_GRAMS = 2_000_000
# A span conflicts with any span that covers at least this fraction of its words.
_CONFLICT_OVERLAP_THRESHOLD = 0.75


@self_cleaning
def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    k: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and the ``spans`` of ``text`` that match a template, in text order.

    Each span has ``first_word`` and ``last_word`` (zero-based), ``template`` (an index into ``templates``),
    ``label`` and ``score``: the number of matching words divided by the template or span length, whichever is
    greater. ASCII case and punctuation are ignored. Fuzzy templates tolerate up to ``max_drift`` inserted or
    deleted words at a time; exact templates match at every occurrence. Licenses often share wording, so a span is
    dropped if a higher-scoring span with a different label covers most of its words.

    A null or empty text has no words and no spans. Duplicate rows each get the same result.
    """
    template_grams = _build_template_grams(docs.sparkSession, templates, k)
    raw_hits = materialize(_find_gram_hits(docs, template_grams, k))
    hits = raw_hits.where("template IS NOT NULL").drop("n_words").distinct()
    spans = _verify_spans(_merge_diagonals(hits, max_drift), k)
    doc_spans = spans.groupBy("key").agg(
        sort_array(collect_list("span")).alias("spans")
    )
    doc_spans = doc_spans.withColumn("spans", _resolve_span_conflicts(col("spans")))
    rows = raw_hits.where("position = -1").select("key", "n_words")
    return rows.join(doc_spans, "key", "left").selectExpr(
        "key.doc_id", "n_words", "coalesce(spans, array()) AS spans"
    )


def tokenize_template(text: str) -> list[str]:
    """Split a template into words using the same tokenization as for scanned texts."""
    return [
        word
        for word in re.split(SEPARATOR_PATTERN, text.encode().lower().decode())
        if word
    ]


def _build_template_grams(
    spark: SparkSession, templates: Sequence[Template], k: int
) -> DataFrame:
    rows = []
    for template_id, template in enumerate(templates):
        words = tokenize_template(template.text)
        if len(words) < k:
            raise ValueError(f"the template {template.text!r} has fewer than {k} words")
        metadata = (template_id, template.label, len(words), float(template.min_score))
        rows += [
            (*metadata, offset, words[offset : offset + k])
            for offset in range(len(words) - k + 1)
        ]
    if len(rows) > MAX_TEMPLATE_GRAMS:
        raise ValueError(
            f"the templates have over {MAX_TEMPLATE_GRAMS} words; scan for them in several parts"
        )
    schema = "template int, label string, length int, min_score double, place int, gram array<string>"
    return create_local_df(spark, rows, schema).withColumn(
        "hash", _gram_hash([col("gram")[i] for i in range(k)])
    )


def _gram_hash(words: Sequence[Column]) -> Column:
    """Hash a k-gram after Unicode lowercasing, which is faster than ASCII-only. Hits are verified exactly later."""
    return xxhash64(*[lower(word) for word in words])


def _find_gram_hits(docs: DataFrame, template_grams: DataFrame, k: int) -> DataFrame:
    """Return a row per matching pair of text and template k-grams, plus a sentinel row at position -1 per text."""
    tokens = array_remove(split(sanitize_text(), SEPARATOR_PATTERN), "")
    texts = docs.select(row_key("text").alias("key"), tokens.alias("words"))
    exploded = texts.withColumn(
        "position", expr(f"explode(sequence(-1, greatest(size(words) - {k}, -1)))")
    )
    words = [get("words", col("position") + i) for i in range(k)]
    is_match = translate(
        concat_ws(" ", *words), ascii_uppercase, ascii_lowercase
    ) == array_join("gram", " ")
    return (
        exploded.withColumn("hash", when(col("position") >= 0, _gram_hash(words)))
        .join(broadcast(template_grams), "hash", "left")
        .where(when(isnull("template"), col("position") == -1).otherwise(is_match))
        .withColumn("n_words", size("words").cast("bigint"))
        .drop("hash", "words", "gram")
    )


def _merge_diagonals(hits: DataFrame, max_drift: int) -> DataFrame:
    """Aggregate ``votes`` and ``hits`` over each run of diagonals that are at most ``max_drift`` apart."""
    group_cols = ["key", "template", "label", "length", "min_score"]
    diagonals = hits.groupBy(
        *group_cols, (col("position") - col("place")).alias("diagonal")
    ).agg(
        count("*").alias("votes"),
        collect_list(struct("position", "place")).alias("hits"),
    )
    window = Window.partitionBy(*group_cols).orderBy("diagonal")
    # A drift of half the template length or more would merge two consecutive copies.
    allowed_drift = expr(
        f"if(min_score < 1, least({max_drift}, (length - 1) div 2), 0)"
    )
    return (
        diagonals.withColumn(
            "opens", col("diagonal") - lag("diagonal").over(window) > allowed_drift
        )
        .withColumn("run", count_if("opens").over(window))
        .groupBy(*group_cols, "run")
        .agg(
            F.sum("votes").alias("votes"),
            collect_list(struct("votes", "hits")).alias("diagonals"),
        )
        .withColumn("hits", expr("flatten(sort_array(diagonals, false).hits)"))
    )


def _verify_spans(candidates: DataFrame, k: int) -> DataFrame:
    """Greedily chain hits that are in order in both texts, best diagonal first, and filter spans by word coverage."""
    in_order = "forall(kept, other -> bigint(hit.position - other.position) * (hit.place - other.place) > 0)"
    chain = f"aggregate(hits, slice(hits, 1, 0), (kept, hit) -> if({in_order}, concat(kept, array(hit)), kept))"
    new_words = f"least({k}, hit.position - get(chain, i - 1).position, hit.place - get(chain, i - 1).place)"
    return (
        candidates.where(f"votes * {k} >= min_score * length")
        .withColumn("chain", sort_array(expr(chain)))
        .selectExpr(
            "*",
            "bigint(chain[0].position) AS first_word",
            f"bigint(element_at(chain, -1).position) + {k - 1} AS last_word",
            f"aggregate(transform(chain, (hit, i) -> {new_words}), 0, (total, words) -> total + words) AS agreeing",
        )
        .withColumn(
            "score", expr("agreeing / greatest(length, last_word - first_word + 1)")
        )
        .where("score >= min_score")
        .select(
            "key",
            struct("first_word", "last_word", "template", "label", "score").alias(
                "span"
            ),
        )
    )


def _resolve_span_conflicts(spans: Column) -> Column:
    """Drop spans that are mostly covered by a higher-scoring span with a different label."""

    def suppresses(other: Column, span: Column) -> Column:
        overlap = (
            least(other.last_word, span.last_word)
            - greatest(other.first_word, span.first_word)
            + 1
        )
        is_covered = overlap >= _CONFLICT_OVERLAP_THRESHOLD * (
            span.last_word - span.first_word + 1
        )
        return (other.score > span.score) & (other.label != span.label) & is_covered

    return F.filter(
        spans,
        lambda span: (span.score == 1)
        | ~exists(spans, lambda other: suppresses(other, span)),
    )
