from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm.support import (
    edge_case_rows,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tracklake.llm.token_output import read_token_records
from tracklake.operators.lineage import materialize
from tracklake.sources.small_tables import create_local_df

GARBLED, COPY, NEAR_COPY, LEAK = range(1000, 1004)
CLEAN_DOC_IDS = range(100, 220)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    """Write a corpus of clean documents, one document for each filter to drop, and edge-case rows; return its path."""
    rng = Random(9)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean_rows = [
        (doc_id, generate_text(rng, 150), "aa", f"source {doc_id % 3}")
        for doc_id in CLEAN_DOC_IDS
    ]
    benchmark_text = generate_text(rng, 30)
    bad_texts = [
        generate_text(rng, 150).upper(),
        clean_rows[0][1],
        f"{clean_rows[1][1]} ka",
        f"{generate_text(rng, 120)} {benchmark_text}",
    ]
    rows = [
        *clean_rows,
        *[
            (doc_id, text, "aa", "web")
            for doc_id, text in enumerate(bad_texts, GARBLED)
        ],
        *edge_case_rows(),
    ]
    tables = {
        "documents": with_clashing_columns(create_documents_df(spark, rows)),
        "labels": create_local_df(
            spark,
            [(doc_id, 1, 0) for doc_id in CLEAN_DOC_IDS[:100]],
            "doc_id bigint, quality int, toxic int",
        ),
        "benchmark": create_local_df(
            spark, [(1, benchmark_text)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus, monkeypatch):
    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, docs, corpus_dir):
            stage_inputs.append(
                (
                    docs.columns,
                    Counter(row.doc_id for row in docs.select("doc_id").collect()),
                )
            )
            return stage(spark, docs, corpus_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    records = corpus_pipeline.run(spark, corpus).collect()
    columns, (raw, filtered, deduplicated, decontaminated, mixed) = zip(*stage_inputs)

    assert all(names == columns[0] for names in columns)
    assert raw - filtered == Counter([GARBLED, 1, 2, 3, None])
    assert filtered - deduplicated == Counter([COPY, NEAR_COPY, 5])
    assert deduplicated - decontaminated == Counter([LEAK])
    assert (
        set(mixed) <= set(decontaminated)
        and max(mixed[doc_id] / decontaminated[doc_id] for doc_id in mixed) == 3
    )
    assert Counter(row.doc_id for row in records) == mixed
    assert read_token_records(spark, records[0].folder).count() == len(records)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_input(spark, corpus, no_documents, stage):
    assert (
        materialize(
            dict(corpus_pipeline.STAGES)[stage](spark, no_documents, corpus)
        ).count()
        == 0
    )
