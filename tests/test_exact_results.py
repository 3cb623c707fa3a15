"""Compare every job that has an exact result with its SQL or Python reference implementation.

Jobs run on the sample tables, on empty tables, and on edge-case tables with nearly every group split into
slices. With ``--thorough`` they also run on a second edge-case dataset without slicing.
"""

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.expected import EXACT_JOBS, JOBS, assert_matches_reference
from tests.support.tables import write_tables


@pytest.fixture(scope="module")
def inputs(spark, slicing_spark, sample_dir, awkward_dir, empty_dir, tmp_path_factory):
    return {
        "sample": (spark, sample_dir),
        "awkward": (spark, awkward_dir),
        "sliced": (
            slicing_spark,
            write_tables(
                tmp_path_factory.mktemp("sliced"), **generate_edge_case_tables(seed=2)
            ),
        ),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, pool, inputs):
    """Submit the job for each selected test case and return futures keyed by job name and dataset."""

    def run_job(name: str, tables: str):
        return JOBS[name](*inputs[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    return {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }


def pytest_generate_tests(metafunc):
    extra_datasets = ["awkward"] if metafunc.config.getoption("thorough", False) else []
    metafunc.parametrize("tables", ["sample", "sliced", "empty", *extra_datasets])
    metafunc.parametrize("name", EXACT_JOBS)


def test_result_matches_reference(name, tables, inputs, results):
    assert_matches_reference(
        name, results.pop((name, tables)).result(), data_dir=inputs[tables][1]
    )
