"""Product and category search by name and category terms.

A term is absent when NULL or empty.  Matching ignores case and treats '%'
and '_' as wildcards.  With only a category term, categories match by suffix
while products match by containment; with both terms, the category term does
not filter products.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.expressions import contains_term, ends_with_term
from shopflow.operators.history import product_categories
from shopflow.operators.lineage import cut
from shopflow.sources.store import Store


def _given(term: str | None) -> bool:
    return term is not None and term != ""


def _linked_products(store: Store, categories: DataFrame) -> DataFrame:
    """Product ids linked to any of the given category rows."""
    return store.product_category.join(categories.select(F.col("id").alias("category_id")),
                                       "category_id", "left_semi").select("product_id")


def search_products(store: Store, name: str | None = None, category: str | None = None) -> DataFrame:
    products = store.product
    if _given(name):
        products = products.where(contains_term(F.col("name"), name))
    elif _given(category):
        matching = store.category.where(contains_term(F.col("name"), category))
        products = products.join(_linked_products(store, matching).withColumnRenamed("product_id", "id"),
                                 "id", "left_semi")
    return (products.join(product_categories(store).withColumnRenamed("product_id", "id"), "id", "left")
            .select("id", "name", "price", "categories"))


def search_categories(store: Store, name: str | None = None, category: str | None = None) -> DataFrame:
    categories = store.category
    if _given(category):
        test = contains_term if _given(name) else ends_with_term
        categories = categories.where(test(F.col("name"), category))
    if _given(name):
        products = store.product.where(contains_term(F.col("name"), name)).select(F.col("id").alias("product_id"))
        linked = store.product_category.join(products, "product_id", "left_semi") \
            .select(F.col("category_id").alias("id"))
        categories = categories.join(linked, "id", "left_semi")
    return categories.select("id", "name")


PRODUCT_SEARCH_ALL_SQL = """
SELECT p.id, p.name, p.price,
       COALESCE((SELECT list_sort(list(DISTINCT c.name)) FROM product_category pc
                 JOIN category c ON c.id = pc.category_id WHERE pc.product_id = p.id), []) AS categories
FROM product p
"""

CATEGORY_SEARCH_ALL_SQL = "SELECT id, name FROM category"


def _pieces(text: Column) -> Column:
    """The distinct runs of 1 to 3 characters of a text, and the empty one."""

    def of(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(text) - size + 1)
        return F.when(F.length(text) >= size, F.transform(starts, lambda i: F.substring(text, i, F.lit(size)))).otherwise(F.array())

    return F.array_distinct(F.concat(F.array(F.lit("")), *map(of, (1, 2, 3))))


def _sent_if_few(rows: DataFrame, few: int = 50_000) -> DataFrame:
    """Stored rows that a join sends to every task while they are few, and else shuffles with the other side."""
    rows = cut(rows)
    return F.broadcast(rows) if rows.count() <= few else rows.hint("merge")


def search_terms(products: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, product_id) for every product (id, name) whose name contains a term, wildcards and all.

    Names and terms are compared in lower case; terms hold no backslash.  A name
    that contains a term also contains each of its pieces of up to three
    characters, so an equi-join on one piece, the one that the fewest names
    have, finds all candidates.  Only they are compared with the term.

    The pieces of all names take many times the room of the names themselves, so
    they are never the side of a join that is sent to every task.
    """
    names = products.select(F.col("id").alias("product_id"), F.lower("name").alias("name"))
    in_names = names.select("product_id", "name", F.explode(_pieces(F.col("name"))).alias("piece"))
    terms = terms.select(F.lower("term").alias("term")).distinct()
    # of a term's text between wildcards the longest part is the most telling
    part = F.array_max(F.transform(F.split("term", "[%_]"), lambda p: F.struct(F.length(p).alias("n"), p.alias("part"))))["part"]
    in_terms = terms.withColumn("part", part).select("term", F.explode(_pieces(F.col("part"))).alias("piece"), "part") \
        .where(F.length("piece") == F.least(F.length("part"), F.lit(3)))
    spread = in_names.join(_sent_if_few(in_terms.select("piece").distinct()), "piece", "left_semi").groupBy("piece").count()
    rarest = _sent_if_few(in_terms.join(spread, "piece").groupBy("term").agg(F.min_by("piece", F.struct("count", "piece")).alias("piece")))
    contains = F.when(F.col("term").rlike("[%_]"), F.like("name", F.concat(F.lit("%"), F.col("term"), F.lit("%")))) \
        .otherwise(F.contains("name", "term"))
    return in_names.join(rarest, "piece").where(contains).select("term", "product_id")


def bulk_product_search(store: Store, terms: DataFrame) -> DataFrame:
    """Search all product names for each of the ``terms`` (term); ``linked`` tells if the product has a category of that name."""
    links = (store.product_category.join(store.category.select(F.col("id").alias("category_id"), F.lower("name").alias("term")), "category_id")
             .select("term", "product_id").distinct().withColumn("linked", F.lit(True)))
    return (search_terms(store.product, terms).join(links, ["term", "product_id"], "left")
            .select("term", "product_id", F.coalesce("linked", F.lit(False)).alias("linked")))


def category_terms(category: DataFrame) -> DataFrame:
    """The category names as search terms: all but the empty one and those with a backslash, which would escape a wildcard."""
    return category.where((F.col("name") != "") & ~F.contains("name", F.lit("\\"))).select(F.lower("name").alias("term")).distinct()


BULK_PRODUCT_SEARCH_SQL = """
WITH term AS (SELECT DISTINCT lower(name) AS term FROM category WHERE name <> '' AND NOT contains(name, chr(92))),
link AS (SELECT DISTINCT lower(c.name) AS term, l.product_id FROM product_category l JOIN category c ON c.id = l.category_id)
SELECT t.term, p.id AS product_id, l.term IS NOT NULL AS linked
FROM term t JOIN product p ON lower(p.name) LIKE '%' || t.term || '%' LEFT JOIN link l ON l.term = t.term AND l.product_id = p.id
"""
