"""Run queries on sample, edge-case and empty datasets, comparing with reference SQL where available."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from showshelf.queries.registry import QUERIES
from showshelf.queries.statements import has_statement, statement
from tests.awkward import generate_edge_case_tables
from tests.builders import write_input_tables
from tests.comparison import assert_same_rows, run_sql

SQL_QUERIES = [name for name in QUERIES if has_statement(name)]
MODEL_DEPENDENT_QUERIES = ["title_sentence_embeddings"]
QUERIES_WITHOUT_SQL = [
    name for name in QUERIES if name not in SQL_QUERIES + MODEL_DEPENDENT_QUERIES
]


@pytest.fixture(scope="module")
def folders(spark, sample_dir, tmp_path_factory):
    return {
        "sample": sample_dir,
        "awkward": write_input_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_input_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(name, data):
        return QUERIES[name](spark, folders[data]).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_reference_sql(results, folders, name, data):
    assert_same_rows(
        results[name, data].result(), run_sql(folders[data], statement(name))
    )


@pytest.mark.parametrize("data", ["awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_handles_edge_case_and_empty_input(results, name, data):
    lists_declared_columns = name == "load_with_schema_evolution"
    has_rows = results[name, data].result().num_rows > 0
    assert has_rows == (data != "empty" or lists_declared_columns)
