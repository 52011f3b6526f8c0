from tracklake.operators import workers
from tracklake.operators.workers import map_batches, per_stage
from tracklake.sources.small_tables import create_local_df


def test_map_batches_limits_batch_size_without_splitting_rows(spark):
    texts = ["a" * 30] * 10 + [None, "b" * 500, ""]
    df = create_local_df(spark, zip(texts), "text string").coalesce(1)

    def collect_batch_texts(batches):
        return ({"texts": [batch["text"].to_pylist()]} for batch in batches)

    batch_rows = map_batches(
        df, collect_batch_texts, "texts array<string>", "text", 100
    ).collect()
    assert [text for (batch,) in batch_rows for text in batch] == texts
    assert len(batch_rows) > 3 and all(
        sum(len(text or "") for text in batch[:-1]) <= 100 for (batch,) in batch_rows
    )


def test_per_stage_cache_is_reused_within_stage_and_cleared_between_stages():
    build = per_stage(lambda name: [name])
    workers._enter_stage(1)
    cached = build("a")
    workers._enter_stage(1)
    assert build("a") is cached and build("b") == ["b"]
    workers._enter_stage(2)
    assert build("a") is not cached
