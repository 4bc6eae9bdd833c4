"""Catalog uploads: split files into lines, validate them and load accepted files.

A file is a text of lines ``categories,name,price`` (categories joined by
'|'), with no header, quoting or trimming.  Uploads are judged as if run one
after another by ``upload_id``: the first failing line of a file decides its
error, and a file with any error loads nothing.  A name counts as taken when
it is stored, loaded by an earlier accepted file, or on an earlier line.

Only the last rule makes files depend on each other, and only through names
that several valid files share.  Those are resolved in rounds: in each round
every undecided file that is the earliest holder of all its names is accepted,
and the other files with one of these names are rejected.  The earliest
undecided file is always decided, so the loop ends, and in practice one or two
rounds settle everything.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.expressions import positive_price, utc_date
from shopflow.operators.access import MISSING_AUTHORIZATION, with_role_flag
from shopflow.operators.ids import max_id, number_rows
from shopflow.operators.lineage import cut
from shopflow.schema import OWNER
from shopflow.sources.store import Store

FILE_MISSING = "Field file is missing."

# Error reasons; the summary report groups by these texts.
WRONG_FIELD_COUNT = "Incorrect number of values on line."
WRONG_PRICE = "Incorrect price on line."
NAME_TAKEN = "Product already exists."


def _line_message(reason: Column, line_no: Column, name: Column) -> Column:
    return (F.when(reason == WRONG_FIELD_COUNT, F.format_string("Incorrect number of values on line %d.", line_no))
            .when(reason == WRONG_PRICE, F.format_string("Incorrect price on line %d.", line_no))
            .when(reason == NAME_TAKEN, F.format_string("Product %s already exists.", name)))


def catalog_lines(uploads: DataFrame) -> DataFrame:
    """(upload_id, line_no, fields): every line of every attached file, numbered from 0.

    Lines split on '\\n' only, so a trailing newline gives an empty last line
    and '\\r' stays in the text; fields split on ',' keeping empty ones.
    """
    return (uploads.where(F.col("content").isNotNull())
            .select("upload_id", F.posexplode(F.split("content", "\n", -1)).alias("line_no", "line"))
            .select("upload_id", F.col("line_no").cast("int"), F.split("line", ",", -1).alias("fields")))


def _no_name(line_no: Column) -> Column:
    """A key of its own for each line without a name: no name holds a line end."""
    return F.concat(F.lit("\n"), line_no.cast("string"))


def checked_lines(uploads: DataFrame, product: DataFrame) -> DataFrame:
    """Lines with the checks that depend on nothing but the file and the stored products.

    Adds name, key (lower-cased name), price, ``shape_error`` (field count or
    price), ``stored`` (name already a product) and ``repeat`` (an earlier
    well-formed line of the same file has the name).
    """
    lines = catalog_lines(uploads)
    three = F.size("fields") == 3
    lines = (lines.withColumn("name", F.when(three, F.col("fields")[1]))
             .withColumn("key", F.coalesce(F.lower("name"), _no_name(F.col("line_no"))))
             .withColumn("price", F.when(three, positive_price(F.col("fields")[2])))
             .withColumn("shape_error", F.when(~three, F.lit(WRONG_FIELD_COUNT))
                         .when(F.col("price").isNull(), F.lit(WRONG_PRICE))))
    stored = product.select(F.lower("name").alias("key")).distinct().withColumn("stored", F.lit(True))
    well_formed = lines.where(F.col("shape_error").isNull())
    first_use = well_formed.groupBy("upload_id", "key").agg(F.min("line_no").alias("_first_line"))
    return (lines.join(stored, "key", "left").join(first_use, ["upload_id", "key"], "left")
            .withColumn("stored", F.coalesce("stored", F.lit(False)))
            .withColumn("repeat", F.coalesce(F.col("_first_line") < F.col("line_no"), F.lit(False)))
            .drop("_first_line"))


def _own_error() -> Column:
    """The reason a line fails on its own file and the store alone, else NULL."""
    return F.coalesce(F.col("shape_error"),
                      F.when(F.col("stored") | F.col("repeat"), F.lit(NAME_TAKEN)))


def catalog_line_errors(uploads: DataFrame, product: DataFrame) -> DataFrame:
    """The first rule each line breaks, judged on its file and the stored products."""
    lines = checked_lines(uploads, product).withColumn("_reason", _own_error())
    return lines.select("upload_id", "line_no",
                        _line_message(F.col("_reason"), F.col("line_no"), F.col("name")).alias("error"))


CATALOG_LINES_SQL_PART = r"""
WITH lines AS (
  SELECT u.upload_id, CAST(r.i - 1 AS INTEGER) AS line_no, string_split(u.parts[r.i], ',') AS fields
  FROM (SELECT upload_id, string_split(content, chr(10)) AS parts FROM catalog_upload WHERE content IS NOT NULL) u,
       range(1, len(u.parts) + 1) r(i)),
shaped AS (
  SELECT *, CASE WHEN len(fields) = 3 THEN fields[2] END AS name,
         CASE WHEN len(fields) = 3 THEN regexp_replace(fields[3], '^\s+|\s+$', '', 'g') END AS price_text
  FROM lines),
checked AS (
  SELECT *, lower(name) AS key,
         CASE WHEN len(fields) <> 3 THEN 'count'
              WHEN NOT regexp_full_match(price_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   OR NOT isfinite(TRY_CAST(price_text AS DOUBLE)) OR TRY_CAST(price_text AS DOUBLE) <= 0 THEN 'price'
         END AS shape
  FROM shaped)
"""

CATALOG_LINE_ERRORS_SQL = CATALOG_LINES_SQL_PART + r"""
SELECT c.upload_id, c.line_no,
       CASE WHEN c.shape = 'count' THEN 'Incorrect number of values on line ' || c.line_no || '.'
            WHEN c.shape = 'price' THEN 'Incorrect price on line ' || c.line_no || '.'
            WHEN c.key IN (SELECT lower(name) FROM product)
              OR EXISTS (SELECT 1 FROM checked e WHERE e.upload_id = c.upload_id AND e.line_no < c.line_no
                         AND e.shape IS NULL AND e.key = c.key)
            THEN 'Product ' || c.name || ' already exists.' END AS error
FROM checked c
"""


def check_feed(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Check the lines (line_no, line) of one feed of any size against each other and the stored products.

    A name's first use, stored products first, is one partial aggregation, so
    neither the feed nor a name on a large share of its lines meets in one task.
    """
    fields = lines.select("line_no", F.split("line", ",", -1).alias("fields"))
    three = F.size("fields") == 3
    read = fields.select("line_no", F.when(three, F.split(F.get("fields", F.lit(0)), r"\|", -1)).alias("categories"),
                         F.when(three, F.get("fields", F.lit(1))).alias("name"),
                         F.when(three, positive_price(F.get("fields", F.lit(2)))).alias("price")) \
        .withColumn("key", F.when(F.col("price").isNotNull(), F.lower("name")).otherwise(_no_name(F.col("line_no"))))
    uses = (read.where(F.col("price").isNotNull()).select("key", "line_no")
            .unionByName(product.select(F.lower("name").alias("key"), F.lit(-1).cast("bigint").alias("line_no"))))
    first = uses.groupBy("key").agg(F.min("line_no").alias("_first"))
    reason = (F.when(F.col("name").isNull(), F.lit(WRONG_FIELD_COUNT)).when(F.col("price").isNull(), F.lit(WRONG_PRICE))
              .when(F.col("_first") < F.col("line_no"), F.lit(NAME_TAKEN)))
    return read.join(first, "key", "left").select(
        "line_no", "categories", "name", "price", _line_message(reason, F.col("line_no"), F.col("name")).alias("error"))


CATALOG_FEED_CHECK_SQL = CATALOG_LINES_SQL_PART.replace("FROM catalog_upload", """FROM (
    SELECT 0 AS upload_id, string_agg(content, chr(10) ORDER BY upload_id) AS content FROM catalog_upload)""") + r"""
SELECT c.line_no::BIGINT AS line_no, CASE WHEN len(fields) = 3 THEN string_split(fields[1], '|') END AS categories, c.name,
       CASE WHEN shape IS NULL THEN price_text::DOUBLE END AS price,
       CASE WHEN shape = 'count' THEN 'Incorrect number of values on line ' || c.line_no || '.'
            WHEN shape = 'price' THEN 'Incorrect price on line ' || c.line_no || '.'
            WHEN c.key IN (SELECT lower(name) FROM product)
              OR c.line_no > min(CASE WHEN shape IS NULL THEN c.line_no END) OVER (PARTITION BY c.key)
            THEN 'Product ' || c.name || ' already exists.' END AS error
FROM checked c
"""


def repeated_catalog_names(uploads: DataFrame, product: DataFrame) -> DataFrame:
    """Three-field lines whose name (ignoring case) is stored or used by an earlier line of any file."""
    lines = catalog_lines(uploads).where(F.size("fields") == 3) \
        .select("upload_id", "line_no", F.col("fields")[1].alias("name"))
    lines = lines.withColumn("key", F.lower("name"))
    stored = product.select(F.lower("name").alias("key")).distinct().withColumn("_stored", F.lit(True))
    first = lines.groupBy("key").agg(F.min(F.struct("upload_id", "line_no")).alias("_first"))
    here = F.struct("upload_id", "line_no")
    return (lines.join(first, "key").join(stored, "key", "left")
            .select("upload_id", "line_no", "name",
                    (F.col("_stored").isNotNull() | (here > F.col("_first"))).alias("is_repeat"),
                    F.when(F.col("_stored").isNull(), F.col("_first.upload_id")).alias("first_upload_id")))


REPEATED_CATALOG_NAMES_SQL = CATALOG_LINES_SQL_PART + r"""
, firsts AS (SELECT key, arg_min(upload_id, (upload_id, line_no)) AS fu, min((upload_id, line_no)) AS fl
             FROM checked WHERE len(fields) = 3 GROUP BY key)
SELECT c.upload_id, c.line_no, c.name,
       (c.key IN (SELECT lower(name) FROM product)) OR (c.upload_id, c.line_no) > f.fl AS is_repeat,
       CASE WHEN c.key IN (SELECT lower(name) FROM product) THEN NULL ELSE f.fu END AS first_upload_id
FROM checked c JOIN firsts f ON f.key = c.key WHERE len(c.fields) = 3
"""


def _accept_in_order(names: DataFrame, rounds_per_checkpoint: int = 3) -> DataFrame:
    """Greedy acceptance by upload order among files whose names may collide.

    ``names`` holds distinct (upload_id, key) of the otherwise valid files.
    Files sharing no name with another valid file are accepted at once.  The
    rounds only see the shared names of files that are still undecided: a file
    that comes first for all of them is accepted, and the other files with its
    names are out.  Returns the accepted upload ids.
    """
    names = cut(names)
    shared = names.groupBy("key").agg(F.count(F.lit(1)).alias("_holders")).where(F.col("_holders") > 1)
    undecided = cut(names.join(shared.select("key"), "key", "left_semi"))
    accepted = names.select("upload_id").distinct().join(undecided, "upload_id", "left_anti")
    done, held = 0, []
    while not undecided.isEmpty():
        first = undecided.groupBy("key").agg(F.min("upload_id").alias("_first"))
        winners = (undecided.join(first, "key").groupBy("upload_id")
                   .agg(F.bool_and(F.col("_first") == F.col("upload_id")).alias("_ok")).where("_ok").select("upload_id").persist())
        taken = undecided.join(winners, "upload_id", "left_semi").select("key")
        decided = undecided.join(taken, "key", "left_semi").select("upload_id")
        accepted, undecided = accepted.unionByName(winners), undecided.join(decided, "upload_id", "left_anti").persist()
        held += [winners, undecided]
        done += 1
        if done % rounds_per_checkpoint == 0:
            accepted, undecided = cut(accepted), cut(undecided)
            while held:
                held.pop().unpersist()
    accepted = cut(accepted)
    for df in held:
        df.unpersist()
    return accepted


@dataclass(frozen=True)
class CatalogOutcome:
    decisions: DataFrame        # upload_id, error, products_added
    accepted_lines: DataFrame   # upload_id, line_no, fields, name, price
    reasons: DataFrame          # upload_id, reason (NULL when loaded)


def judge_uploads(store: Store, uploads: DataFrame) -> CatalogOutcome:
    """Decide every upload as if they ran one after another by upload_id."""
    files = with_role_flag(uploads.select("upload_id", "email", "content"), store, OWNER)
    lines = cut(checked_lines(files.where("allowed"), store.product).withColumn("_own", _own_error()))
    own_first = (lines.where(F.col("_own").isNotNull()).groupBy("upload_id")
                 .agg(F.min("line_no").alias("_own_line")))
    candidates = files.where("allowed AND content IS NOT NULL").join(own_first, "upload_id", "left_anti")
    names = lines.join(candidates.select("upload_id"), "upload_id", "left_semi") \
        .select("upload_id", "key").distinct()
    accepted = _accept_in_order(names)
    loaded = names.join(accepted, "upload_id", "left_semi").select("key", F.col("upload_id").alias("_loader"))
    collisions = (lines.where(F.col("shape_error").isNull()).join(loaded, "key")
                  .where(F.col("_loader") < F.col("upload_id"))
                  .groupBy("upload_id").agg(F.min("line_no").alias("_hit_line")))
    first_bad = (lines.join(own_first, "upload_id", "left").join(collisions, "upload_id", "left")
                 .where(F.col("line_no") == F.least("_own_line", "_hit_line"))
                 .select("upload_id", "line_no", "name",
                         F.coalesce("_own", F.lit(NAME_TAKEN)).alias("_line_reason")))
    counts = lines.groupBy("upload_id").agg(F.count(F.lit(1)).cast("int").alias("_lines"))
    judged = (files.join(first_bad, "upload_id", "left").join(counts, "upload_id", "left")
              .join(accepted.withColumn("_accepted", F.lit(True)), "upload_id", "left"))
    reason = (F.when(~F.col("allowed"), F.lit(MISSING_AUTHORIZATION))
              .when(F.col("content").isNull(), F.lit(FILE_MISSING))
              .when(F.col("_accepted").isNull(), F.col("_line_reason")))
    error = (F.when(~F.col("allowed"), F.lit(MISSING_AUTHORIZATION))
             .when(F.col("content").isNull(), F.lit(FILE_MISSING))
             .when(F.col("_accepted").isNull(),
                   _line_message(F.col("_line_reason"), F.col("line_no"), F.col("name"))))
    decided = cut(judged.select(
        "upload_id", error.alias("error"), reason.alias("reason"),
        F.when(F.col("_accepted"), F.col("_lines")).otherwise(F.lit(0)).cast("int").alias("products_added")))
    return CatalogOutcome(
        decisions=decided.select("upload_id", "error", "products_added"),
        accepted_lines=lines.join(accepted, "upload_id", "left_semi")
        .select("upload_id", "line_no", "fields", "name", "price"),
        reasons=decided.select("upload_id", "reason", "products_added"))


def _category_uses(accepted_lines: DataFrame) -> DataFrame:
    """Every category name on an accepted line, in (upload, line, position) order."""
    return accepted_lines.select(
        "upload_id", "line_no",
        F.posexplode(F.split(F.col("fields")[0], r"\|", -1)).alias("pos", "category_name")) \
        .withColumn("category_key", F.lower("category_name"))


def new_categories_from(store: Store, accepted_lines: DataFrame) -> DataFrame:
    """Category names first used by the accepted lines, spelt as at first use, with new ids."""
    uses = _category_uses(accepted_lines)
    known = store.category.select(F.lower("name").alias("category_key")).distinct()
    first = (uses.join(known, "category_key", "left_anti")
             .groupBy("category_key")
             .agg(F.min(F.struct("upload_id", "line_no", "pos", "category_name")).alias("_first")))
    start = max_id(store.category) + 1
    return (number_rows(first.select("category_key", F.col("_first.upload_id").alias("u"),
                                     F.col("_first.line_no").alias("l"), F.col("_first.pos").alias("p"),
                                     F.col("_first.category_name").alias("name")),
                        [F.col("u"), F.col("l"), F.col("p")], "id", start)
            .select("id", "name", "category_key"))


def load_catalog_rows(store: Store, uploads: DataFrame) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """The rows that loading the accepted files adds, per table, with the decisions and new categories."""
    outcome = judge_uploads(store, uploads)
    accepted = cut(outcome.accepted_lines)
    products = cut(number_rows(accepted, [F.col("upload_id"), F.col("line_no")], "product_id",
                               max_id(store.product) + 1))
    fresh = cut(new_categories_from(store, accepted))
    stored_pick = store.category.groupBy(F.lower("name").alias("category_key")) \
        .agg(F.min("id").alias("category_id"))
    lookup = stored_pick.unionByName(fresh.select("category_key", F.col("id").alias("category_id")))
    uses = _category_uses(accepted).join(lookup, "category_key") \
        .join(products.select("upload_id", "line_no", "product_id"), ["upload_id", "line_no"])
    links = number_rows(uses, [F.col("upload_id"), F.col("line_no"), F.col("pos")], "id",
                        max_id(store.product_category) + 1)
    added = {"product": products.select(F.col("product_id").alias("id"), "name", "price"),
             "category": fresh.select("id", "name"),
             "product_category": links.select("id", "product_id", "category_id")}
    return added, outcome.decisions, fresh.select("id", "name")


def load_catalog(store: Store, uploads: DataFrame) -> tuple[Store, DataFrame, DataFrame]:
    """Load every accepted file: new products, new categories and links.

    Returns the new store, the per-upload decisions and the new categories.
    """
    added, decisions, fresh = load_catalog_rows(store, uploads)
    new_store = store.with_tables(**{t: getattr(store, t).unionByName(df) for t, df in added.items()})
    return new_store, decisions, fresh


def catalog_rows(store: Store) -> DataFrame:
    """The rows of the product, category and link tables in one table; columns that a table lacks are NULL."""
    product, category, link = [getattr(store, t).withColumn("table_name", F.lit(t))
                               for t in ("product", "category", "product_category")]
    return (product.unionByName(category, allowMissingColumns=True).unionByName(link, allowMissingColumns=True)
            .select("table_name", "id", "name", "price", "product_id", "category_id"))


def catalog_upload_summary(uploads: DataFrame, reasons: DataFrame) -> DataFrame:
    """Uploads per UTC day and outcome ('loaded' or the error without line number and name)."""
    return (uploads.select("upload_id", utc_date(F.col("ts")).alias("day")).join(reasons, "upload_id")
            .groupBy("day", F.coalesce("reason", F.lit("loaded")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("uploads"),
                 F.sum("products_added").cast("bigint").alias("products_added")))
