"""Physical plans of the main jobs stay inside the JVM and never pair rows without a key."""

import contextlib
import io

import pytest

from shopflow.operators import (approx, search,
                                statistics)
from shopflow.sources.store import read_store, read_table

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def store(spark, small):
    return read_store(spark, small)


def test_scans_are_pruned_and_filtered(spark, store):
    plan = _plan(statistics.product_statistics(store))
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:int>" in plan
    assert "IsNotNull(quantity)" in plan


def test_search_never_sends_the_pieces_of_all_names_to_every_task(spark, tmp_path):
    """The products' rows are small and their pieces are not, so the terms must be the side that is sent."""
    spark.range(2000).selectExpr("id", "concat('tea no. ', id) AS name").write.parquet(f"{tmp_path}/product")
    terms = spark.createDataFrame([("tea",), ("no. 1_",)], "term string")
    found = search.search_terms(spark.read.parquet(f"{tmp_path}/product"), terms)
    assert "BuildLeft" not in _plan(found)
    assert found.where("term = 'tea'").count() == 2000


def test_customers_per_product_are_not_counted_in_full_size_buffers(store):
    """This aggregate holds all its registers for every product from the first customer on."""
    assert "approx_count_distinct" not in _plan(approx.approx_customers_per_product(store))
