"""Test every job on tables that are null except for ids and toxicity labels."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq

from samefirm.llm import jobs
from tests.llm.corpus import read_table

JOBS = [
    job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and not name.startswith("_")
]


def test_jobs_return_one_row_per_input_row(spark, sample_data, tmp_path):
    for name in ("documents", "labels", "pages"):
        schema = read_table(sample_data / "sf0.001", name).schema
        rows = [{schema.names[0]: row_id, "toxic": row_id % 2} for row_id in range(9)]
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet")

    def collect_result_ids(job):
        return sorted(row[0] for row in job(spark, str(tmp_path)).collect())

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(collect_result_ids, JOBS)) == [list(range(9))] * 10
