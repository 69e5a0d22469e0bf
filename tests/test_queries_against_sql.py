"""Test that every query with a reference SQL statement returns the same columns, types and rows as that statement."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import barlake.queries
from barlake.queries import exports
from tests.support import assert_matches_sql, assert_same_rows, run_sql


def discover_sql_queries():
    for module_info in pkgutil.iter_modules(barlake.queries.__path__):
        members = vars(importlib.import_module(f"barlake.queries.{module_info.name}"))
        for name, sql in members.items():
            if name.endswith("_SQL"):
                query = members[name.removesuffix("_SQL").lower()]
                yield pytest.param(query, sql, id=query.__name__)


@pytest.fixture(scope="module")
def comparisons(request, spark, folder):
    """Return a future per selected comparison. They run concurrently because one small job leaves most cores idle."""

    def compare(query, sql):
        assert_matches_sql(query(spark, folder), folder, sql)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    sql_by_query = {params["query"]: params["sql"] for params in selected_params}
    with ThreadPoolExecutor(4) as pool:
        return {
            (query, sql): pool.submit(compare, query, sql)
            for query, sql in sql_by_query.items()
        }


@pytest.mark.parametrize(("query", "sql"), list(discover_sql_queries()))
def test_query_matches_reference_sql(comparisons, query, sql):
    comparisons[query, sql].result()


def test_dimension_upsert_preserves_existing_ids_and_assigns_unique_new_ids(
    spark, folder
):
    dimensions_df = exports.upsert_dimensions(spark, folder)
    assert_matches_sql(
        dimensions_df.drop("id"), folder, exports.DIMENSIONS_WITHOUT_NEW_IDS_SQL
    )
    rows = dimensions_df.collect()
    assert all(row.id is not None and row.old_id in (None, row.id) for row in rows)
    assert len({(row.dimension, row.id) for row in rows}) == len(rows)


def test_exported_facts_map_products_to_ids_one_to_one(spark, folder):
    facts_df = exports.export_star_schema(spark, folder)
    assert_matches_sql(
        facts_df.drop("product_id"), folder, exports.FACTS_WITHOUT_NEW_IDS_SQL
    )
    names, ids = zip(*facts_df.select("product", "product_id").distinct().collect())
    assert len(set(names)) == len(set(ids)) == len(ids) and None not in ids


def test_fact_rows_match_export_reference_sql(spark, folder):
    expected_sql = f"SELECT * EXCLUDE (source, product, old_product_id) FROM ({exports.FACTS_WITHOUT_NEW_IDS_SQL})"
    facts_df = exports.build_fact_rows(spark, folder).dropna(
        subset=["data_source_id", "product_id"]
    )
    assert_same_rows(
        facts_df.drop("data_source_id", "product_id"), run_sql(folder, expected_sql)
    )
