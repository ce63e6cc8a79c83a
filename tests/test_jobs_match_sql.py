"""Compare each job that has reference SQL against it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyshop.plans.catalog import JOBS
from tallyshop.workspace import MAX_CONCURRENT_ACTIONS
from tests.support import (
    assert_matches_sql,
    get_reference_sql,
    force_multiple_partitions,
)


@pytest.fixture(scope="module")
def comparisons(request, spark, medium_shop, odd_shop, empty_shop):
    """Yield comparison futures per selected job. Running serially would leave most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.path == request.path
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        MAX_CONCURRENT_ACTIONS
    ) as pool:
        sessions = {
            medium_shop: spark,
            odd_shop: force_multiple_partitions(spark, patch),
            empty_shop: spark,
        }

        def compare_with_sql(job: str, shop_dir: str) -> None:
            assert_matches_sql(
                JOBS[job](sessions[shop_dir], shop_dir),
                get_reference_sql(job),
                shop_dir,
            )

        jobs = [item.callspec.params["job"] for item in selected_tests]
        yield {
            job: [pool.submit(compare_with_sql, job, shop_dir) for shop_dir in sessions]
            for job in jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(comparisons, job):
    for future in comparisons[job]:
        future.result()
