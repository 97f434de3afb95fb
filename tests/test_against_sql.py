"""Compare every built-in query and recipe that has reference SQL with DuckDB's result.

Each runs on the regular datasets, and on the dirty ("rough") ones with an alternate Spark config.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallyhouse import recipes
from tallyhouse.cli import QUERY_PACKAGES
from tests.compare import assert_matches_sql, get_physical_plan

# Results must not depend on any of these settings.
ALTERNATE_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}
UNWANTED_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def discover_queries_with_sql() -> dict[str, tuple[Callable, str]]:
    """Pair each query with the SQL constant of its uppercased name, in its own or its ``sql`` module."""
    module_names = [f"tallyhouse.{package}.queries" for package in QUERY_PACKAGES]
    module_names += [
        m.name for m in pkgutil.iter_modules(recipes.__path__, "tallyhouse.recipes.")
    ]
    queries = {}
    for module_name in module_names:
        sql_namespace = vars(
            importlib.import_module(module_name.replace(".queries", ".sql"))
        )
        for name, member in vars(importlib.import_module(module_name)).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module_name
            )
            if is_module_function and name.upper() in sql_namespace:
                queries[name] = (member, sql_namespace[name.upper()])
    return queries


QUERIES = discover_queries_with_sql()


@pytest.fixture(scope="module")
def folders(data_dir, rough_dir) -> dict[str, str]:
    return {"regular": data_dir, "rough": rough_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries concurrently, since they are latency-bound on small data."""
    sessions = {"regular": spark, "rough": spark.newSession()}
    for key, value in ALTERNATE_SPARK_CONF.items():
        sessions["rough"].conf.set(key, value)

    def run_query(name: str, data: str):
        df = QUERIES[name][0](sessions[data], folders[data])
        return df, df.toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(8)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["regular", "rough"])
def test_query_matches_reference_sql(name, data, results, folders):
    df, arrow_table = results[name, data].result()
    assert_matches_sql(arrow_table, QUERIES[name][1], folders[data])
    plan = get_physical_plan(df)
    assert not [operator for operator in UNWANTED_OPERATORS if operator in plan]
    if data == "regular":
        assert arrow_table.num_rows > 0
