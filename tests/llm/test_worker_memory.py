"""Test that Python workers release memory after a task completes."""

import os
from pathlib import Path

import pyarrow as pa

from tillstone.llm.corpus import map_partitions


def test_worker_releases_memory_after_task_completes(spark):
    def get_rss_bytes(pid):
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGESIZE"
        )

    def allocate_memory(batches):
        list(batches)
        arrays = [pa.repeat(n, 1 << 18) for n in range(100)]
        peak_rss = get_rss_bytes(os.getpid())
        arrays.clear()
        yield {"process": [os.getpid()], "peak": [peak_rss]}

    result_df = map_partitions(
        spark.range(0, 1, 1, 1), allocate_memory, "process long, peak long"
    )
    ((pid, peak_rss),) = result_df.collect()
    assert peak_rss - get_rss_bytes(pid) > 150 << 20
