"""Tests that each exact (non-approximate) query returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import eventlake
from eventlake.catalog import QUERIES
from tests.compare import assert_same_rows, run_reference_sql

SQL_QUERY_NAMES = sorted(
    path.stem
    for path in Path(eventlake.__file__).parent.rglob("*.sql")
    if path.stem in QUERIES
)


@pytest.fixture(scope="module")
def inputs(spark, sample_dir, unusual_spark, odd_dir) -> dict:
    """Map each dataset to its Spark session and directory. The edge-case ("odd") dataset uses the large-input plans."""
    return {"sample": (spark, sample_dir), "odd": (unusual_spark, odd_dir)}


@pytest.fixture(scope="module")
def results(request, inputs):
    """Yield result futures for the selected cases. Four queries run concurrently because planning dominates runtime."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["kind"]): pool.submit(
            lambda name, kind: QUERIES[name](*inputs[kind]).toArrow(), **case
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("kind", ["sample", "odd"])
@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(inputs, results, name, kind):
    _, data_dir = inputs[kind]
    expected = run_reference_sql(data_dir, name)
    assert expected.num_rows
    assert_same_rows(results[name, kind].result(), expected)
