"""Compare every query that has a SQL equivalent with DuckDB on typical, dirty and empty tables."""

from __future__ import annotations

from importlib import import_module

import pytest

from staycast.queries import get_all_queries, features
from staycast.session import background
from tests import made_up
from tests.comparison import connect, diff_tables
from tests.conftest import shrink_limits


def get_query_sql_pairs() -> list:
    """Pair each query with the SQL constant of the same name in its sibling `_sql` module."""
    return [
        pytest.param(query, sql, id=name)
        for name, query in get_all_queries().items()
        if (
            sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
        )
    ]


@pytest.fixture(scope="module", params=["usual", "odd", "empty"])
def data_dir(request, tmp_path_factory, tiny_dir):
    """Yield the input directory. Dirty tables use lowered limits to exercise large-table paths."""
    if request.param == "usual":
        yield tiny_dir
        return
    tables = made_up.generate_dirty_tables()
    with pytest.MonkeyPatch.context() as monkeypatch:
        if request.param == "odd":
            shrink_limits(monkeypatch)
        else:
            tables = dict.fromkeys(tables, [])
        yield made_up.write_tables(
            tmp_path_factory.mktemp(request.param), tables, tiny_dir
        )


@pytest.fixture(scope="module")
def answers(request, spark, data_dir):
    """Yield a future per selected query. They run concurrently, as each leaves most cores idle."""
    cases = (item for item in request.session.items if item.module is request.module)
    queries = dict.fromkeys(case.callspec.params["query"] for case in cases)
    with background(spark) as submit:
        yield {
            q: submit(lambda query=q: query(spark, data_dir).toArrow()) for q in queries
        }


@pytest.mark.parametrize("query, sql", get_query_sql_pairs())
def test_query_matches_sql(data_dir, answers, query, sql):
    connection = connect(data_dir)
    if query is features.feature_state_roundtrip and not len(
        connection.sql("FROM subscribers_raw")
    ):
        with pytest.raises(ValueError, match="no usable rows"):
            answers[query].result()
    else:
        assert (
            diff_tables(answers[query].result(), connection.sql(sql).to_arrow_table())
            == []
        )
