import gc
import re
from pathlib import Path

import pyarrow as pa

from rationcast.llm.tables import limit_arrow_batch_size
from rationcast.llm.tasks import map_batches


def resident_mb() -> int:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        // 1024
    )


def test_task_releases_memory_on_completion(spark, monkeypatch):
    def allocate_arrays(batches):
        arrays = [pa.repeat(1, 1 << 18) for _ in range(100)]
        yield pa.record_batch({"id": [len(arrays)]})

    df = spark.range(1)
    monkeypatch.setattr(type(df), "mapInArrow", lambda _, function, schema: function)
    task = map_batches(df, allocate_arrays, "id long")
    (task_rss_mb,) = [resident_mb() for _ in task([])]
    assert resident_mb() < task_rss_mb - 150


def test_arrow_batch_limit_sends_large_rows_one_per_batch(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_rows": [len(batch)]}) for batch in batches)

    df = spark.range(0, 3, 1, 1).selectExpr("repeat(string(id), 2000000) AS text")
    with limit_arrow_batch_size(spark):
        assert [
            row.n_rows
            for row in map_batches(df, get_batch_sizes, "n_rows long").collect()
        ] == [1, 1, 1]


def test_task_leaves_few_tracked_objects_for_post_task_gc(spark):
    def count_gc_objects(batches):
        for _ in batches:
            yield pa.record_batch({"n_objects": [len(gc.get_objects())]})

    assert (
        map_batches(spark.range(0, 1, 1, 1), count_gc_objects, "n_objects long")
        .collect()[0]
        .n_objects
        < 30_000
    )
