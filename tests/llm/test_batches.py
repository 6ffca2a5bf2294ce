"""Tests for processing Arrow batches of text inside Spark tasks."""

from types import SimpleNamespace

import pyarrow as pa

from boxtally.llm import batches


def test_releases_unused_memory_before_task_and_after_each_batch(spark, monkeypatch):
    events = []
    texts = [pa.array(["a"]), pa.array(["b"])]
    pool = SimpleNamespace(release_unused=lambda: events.append("release"))
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    monkeypatch.setattr(
        batches.F, "arrow_udf", lambda _: lambda func: lambda _: func(iter(texts))
    )
    for result in batches.map_texts(lambda chunk: chunk, "string"):
        events.extend(result.to_pylist())
    assert events == ["release", "a", "release", "b", "release"]
