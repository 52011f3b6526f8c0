from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col, input_file_name

from tests.llm.support import edge_case_rows, create_documents_df, words_of
from tests.support import plain
from tests.support.compare import assert_same_rows
from tracklake.llm.jobs import build_cyclic_weights, source_mix
from tracklake.llm.mixing import CHUNK_ROWS, apportion, mix_sources, mix_documents
from tracklake.sources.small_tables import create_local_df

WEIGHT_COLUMNS = "source string, weight double"


def apportion_sequentially(votes: list[int], total_seats: int) -> list[int]:
    seats = [0] * len(votes)
    for _ in range(total_seats if any(votes) else 0):
        seats[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
            )
        ] += 1
    return seats


def compute_capped_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: index % 3 + 1 for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            source: 3.0 * sizes[source]
            for source in weights
            if scale * weights[source] > 3 * sizes[source]
        }
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        targets, weights = targets | capped, {
            source: weights[source] for source in weights.keys() - capped.keys()
        }


def assert_meets_targets(mix_rows: list, input_rows: list[tuple]) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in input_rows:
        sizes[source] += len(words_of(text))
    targets = compute_capped_targets(sizes)
    expected = [
        (doc_id, len(words_of(text)), sizes[source], targets[source])
        for doc_id, text, _, source in input_rows
    ]
    assert_same_rows(
        [(row.doc_id, row.size, row.source_size, row.target) for row in mix_rows],
        expected,
    )
    for row in mix_rows:
        sampled_sizes[row.source] += row.taken
        assert (
            0 <= row.taken <= 3 * row.size
            and abs(row.taken - row.copies * row.size) <= row.size
        )
    assert sampled_sizes == pytest.approx(targets, rel=0.01, abs=1)


def test_apportion_allocates_seats_by_highest_quotient(spark):
    rng = Random(1)
    districts = [
        ([0, 0], 3),
        ([5, 5, 5], 2),
        ([7], 0),
        ([10**6, *[1] * 30], 40),
        ([1000, *[30] * 30], 20),
    ]
    districts += [
        (rng.choices(range(50), k=rng.randint(1, 9)), rng.randrange(99))
        for _ in range(60)
    ]
    expected = [
        (district, party, votes[party], total_seats, seats)
        for district, (votes, total_seats) in enumerate(districts)
        for party, seats in enumerate(apportion_sequentially(votes, total_seats))
    ]
    parties = create_local_df(
        spark, expected, "district int, party int, votes bigint, house bigint"
    )
    assert_same_rows(
        apportion(parties, ["district"], "party", "votes", "house").collect(), expected
    )


def test_source_mix_job_meets_all_targets(spark, sample_source):
    rows = [
        (doc["doc_id"], doc["text"], None, doc["source"])
        for doc in plain.read_table(sample_source, "documents")
    ]
    assert_meets_targets(source_mix(spark, sample_source).collect(), rows)


def test_mix_with_sharded_skewed_source_is_independent_of_partitioning(spark):
    rng = Random(2)
    sources = ["hot"] * 10 + ["Z", "a", "a", "é", "é", "é", None]
    rows = [
        (doc_id, "w " * rng.randrange(200), None, rng.choice(sources))
        for doc_id in range(1500)
    ]
    docs = create_documents_df(spark, [*rows, (-1, "w w", None, "tiny")])
    baseline, repartitioned, reseeded = (
        mix_sources(
            docs.repartition(partitions),
            build_cyclic_weights(docs),
            shard_documents=40,
            seed=seed,
        ).collect()
        for partitions, seed in ((1, 0), (7, 0), (1, 1))
    )
    assert_meets_targets(baseline, docs.collect())
    assert Counter(baseline) == Counter(repartitioned) != Counter(reseeded)


def test_heavily_duplicated_row_is_spread_across_tasks_with_exact_copy_counts(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    duplicates = [(7, "w w w", None, "a")] * (20 * CHUNK_ROWS + 5)
    rows = duplicates + [(100 + i, "w " * 50, None, "b") for i in range(400)]
    docs = create_documents_df(spark, rows)
    mix = mix_sources(docs, build_cyclic_weights(docs), shard_documents=100)
    mix_rows = mix.collect()
    assert_meets_targets(mix_rows, rows)
    task_counts = mix.where("doc_id = 7").groupBy(input_file_name()).count().collect()
    assert max(count for _, count in task_counts) < len(duplicates) / 2

    mixed = mix_documents(
        docs, build_cyclic_weights(docs), shard_documents=100
    ).collect()
    expected_counts = Counter(row.doc_id for row in mix_rows for _ in range(row.copies))
    assert Counter(
        row.doc_id for row in mixed
    ) == expected_counts and CHUNK_ROWS < expected_counts[7] < len(duplicates)


def test_edge_case_rows_meet_targets(awkward):
    assert_meets_targets(
        mix_sources(awkward, build_cyclic_weights(awkward)).collect(), edge_case_rows()
    )


def test_upsampling_repeats_whole_documents(spark, awkward):
    weights = create_local_df(
        spark,
        [("web", 1.0), (None, 1.0), ("books", 0.0), ("absent", 9.0)],
        WEIGHT_COLUMNS,
    )
    mixed = mix_documents(awkward, weights)
    expected_docs = awkward.where("nvl(source, 'web') = 'web'").where(
        col("text").rlike(r"\w")
    )
    assert_same_rows(mixed.collect(), expected_docs.collect() * 3)


def test_samples_nothing_from_empty_input_or_blank_documents(spark, no_documents):
    assert mix_documents(no_documents, build_cyclic_weights(no_documents)).count() == 0
    blank_docs = create_documents_df(spark, [(1, "", None, "a"), (2, None, None, "b")])
    assert mix_sources(blank_docs, build_cyclic_weights(blank_docs)).select(
        "target", "taken"
    ).collect() == [(0, 0), (0, 0)]
