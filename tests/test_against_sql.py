"""Check every query that has a SQL equivalent against DuckDB, on both generated tables and edge-case rows."""

import importlib
import re

import pytest

from tests.support import assert_matches_sql, get_executed_plan

DOMAINS = (
    "shop",
    "logs",
    "trees",
    "reviews",
    "cities",
    "rates",
    "tweets",
    "forum",
    "quotes",
    "images",
    "examples",
)


def get_queries_with_sql():
    """Pair each query ``name`` in a domain's ``queries`` module with the statement ``NAME`` in its ``sql`` module."""
    for domain in DOMAINS:
        queries, sql = (
            importlib.import_module(f"emberline.{domain}.{module}")
            for module in ("queries", "sql")
        )
        for name, statement in vars(sql).items():
            if (
                name.isupper()
                and not name.startswith("_")
                and hasattr(queries, name.lower())
            ):
                yield pytest.param(
                    getattr(queries, name.lower()),
                    statement,
                    id=f"{domain}.{name.lower()}",
                )


@pytest.mark.parametrize(("query", "statement"), list(get_queries_with_sql()))
def test_query_matches_sql(spark, any_dir, query, statement):
    result_df = query(spark, any_dir)
    assert_matches_sql(result_df, statement, any_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(result_df)
    )
