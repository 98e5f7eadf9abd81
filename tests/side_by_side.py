"""Run parametrized test cases concurrently, since Spark is mostly idle on small tables."""

from concurrent.futures import ThreadPoolExecutor


def run_cases_concurrently(request, job_factory):
    """Submit the job returned by ``job_factory(**params)`` for each selected test case.

    Intended as the body of a module-scoped fixture. Yields a function that takes a case's
    parameters and blocks until its result is available.
    """
    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        item.callspec.params
        for item in items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    futures = {
        frozenset(case.items()): pool.submit(job_factory(**case)) for case in cases
    }
    yield lambda **case: futures[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)
