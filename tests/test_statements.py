"""Test that every job with an exact result matches its reference SQL statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from samefirm.plans.catalogue import discover_jobs
from samefirm.statements import statement_files
from tests.awkward import generate_edge_case_rows
from tests.comparing import assert_matches_statement
from tests.tables import write_tables

JOBS = {name: job for name, job in discover_jobs().items() if name in statement_files()}

# Jobs whose aggregations, loops or streams need special handling for empty tables.
EMPTY_INPUT_JOBS = (
    "quarterly_run_resume",
    "run_control_totals",
    "correction_impact",
    "source_integrity_report",
    "corporate_families",
    "ultimate_parents",
    "similar_names_across_domains",
    "stream_company_state",
    "stream_drift_alerts",
)
CASES = [
    *[("mixed", name) for name in JOBS],
    *[("empty", name) for name in EMPTY_INPUT_JOBS],
]


@pytest.fixture(scope="module")
def folders(sample_data, tmp_path_factory) -> dict[str, str]:
    """Return paths to two datasets: the smallest sample plus edge-case rows, and empty tables."""
    mixed_tables = {
        name: pq.read_table(sample_data / "sf0.001" / f"{name}.parquet").to_pylist()
        + rows
        for name, rows in generate_edge_case_rows(seed=1).items()
    }
    return {
        "mixed": write_tables(tmp_path_factory.mktemp("mixed"), mixed_tables),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a job on tiny tables uses only one core."""

    def run_job(dataset: str, job_name: str):
        return JOBS[job_name](spark, folders[dataset]).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    cases = [(params["tables"], params["name"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_matches_reference_sql(results, folders, tables, name):
    result = results[tables, name].result()
    assert tables == "empty" or result.num_rows > 0
    assert_matches_statement(result, name, folders[tables])
