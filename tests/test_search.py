import random

import pytest

from shopflow.operators import search
from shopflow.plans import reports as jobs
from tests.helpers import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_category_names_in_product_names(spark, scale, medium, odd):
    folder = medium if scale == "sf0.01" else odd
    want = duckdb_frame(folder, search.BULK_PRODUCT_SEARCH_SQL)
    assert len(want) > 100
    assert_same_rows(jobs.bulk_product_search(spark, folder).toPandas(), want, ["term", "product_id"])


def test_any_terms_equal_brute_force(spark):
    """Short, repeated and wildcard terms, also ones without any letter."""
    pick = random.Random(6)

    def text(letters: str, most: int) -> str:
        return "".join(pick.choices(letters, k=pick.randrange(most)))

    products = spark.createDataFrame([(i, text("abÉé ", 9)) for i in range(300)], "id long, name string")
    terms = spark.createDataFrame([(text("abÉ ", 5),) for _ in range(40)] + [(text("abé%_", 6),) for _ in range(80)] + [("%",), ("__",)], "term string")
    want = products.crossJoin(terms.distinct()).where("lower(name) LIKE concat('%', lower(term), '%')").selectExpr("lower(term)", "id").distinct()
    got = [tuple(r) for r in search.search_terms(products, terms).collect()]
    assert sorted(got) == sorted(map(tuple, want.collect()))
