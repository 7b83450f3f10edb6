"""Pagination for offers and dimension tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerloom.operators.ranking import numbered, with_new_ids
from offerloom.registry import job
from offerloom.sources.inputs import entries, load

DEFAULT_PAGE_SIZE = 10
MAX_PAGE_SIZE = 100
LISTED_TABLES = {"offre": "offer_catalog", "lieu": "dim_lieu"}


def _check_page(page: int, page_size: int) -> None:
    if page < 1 or not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(
            f"pages are numbered from 1 and hold from 1 to {MAX_PAGE_SIZE} rows"
        )


def pagination_columns(page_size: str | int) -> list[Column]:
    """Derive ``pages``, ``has_next`` and ``has_prev`` from the ``total`` and ``page`` columns."""
    pages = f"(total + {page_size} - 1) div {page_size}"
    return [
        F.expr(f"{pages} as pages"),
        F.expr(f"page < {pages} as has_next"),
        F.expr("page > 1 as has_prev"),
    ]


def build_page_index(ids: DataFrame, page_size: int) -> DataFrame:
    """Compute the id range of every page of every list from each row's ``list_name`` and ``id``.

    The index lets any page be fetched with a range filter on the id, regardless of its offset.
    """
    _check_page(1, page_size)
    ranked = numbered(ids, ["id"], ["list_name"], totals={"total": F.lit(1)})
    pages = ranked.groupBy(
        "list_name", F.expr(f"(rank - 1) div {page_size} + 1").alias("page")
    ).agg(
        F.expr("count(*) as items"),
        F.expr("min(id) as first_id"),
        F.expr("max(id) as last_id"),
        F.expr("max(total) as total"),
    )
    return pages.select("*", *pagination_columns(page_size))


def get_page(
    df: DataFrame, key: str, page: int, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return one page ordered by the unique ``key``, with the total count and pagination columns.

    Only the keys are sorted, and the preceding rows are never collected into a single task.
    """
    _check_page(page, page_size)
    ranked, total = with_new_ids(df.select(key), "place", order=[key])
    page_keys = ranked.filter(
        F.col("place").between((page - 1) * page_size + 1, page * page_size)
    ).collect()
    page_df = df.filter(F.col(key).isin([row[key] for row in page_keys])).orderBy(key)
    return page_df.selectExpr("*", f"{page} as page", f"{total}L as total").select(
        "*", *pagination_columns(page_size)
    )


def get_page_after(
    df: DataFrame,
    key: str,
    last_seen: object = None,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return the page after ``last_seen`` using keyset pagination; the filter is pushed down to the scan."""
    remaining = df if last_seen is None else df.filter(F.col(key) > last_seen)
    return remaining.orderBy(key).limit(page_size)


@job
def list_pages(
    spark: SparkSession, data_dir: str, page_size: int = MAX_PAGE_SIZE
) -> DataFrame:
    """Build the page index for offers, locations and all small dimensions, with totals and pagination columns."""
    ids = load(spark, data_dir, "ref_lists").selectExpr(
        "'dim_' || list_name as list_name", "entry_id as id"
    )
    for list_name, table in LISTED_TABLES.items():
        df = load(spark, data_dir, table)
        ids = ids.union(df.select(F.lit(list_name), df.columns[0]))
    return build_page_index(ids, page_size)


@job
def browse_list(
    spark: SparkSession,
    data_dir: str,
    list_name: str = "offre",
    page: int | None = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of a list, named as in ``list_pages``, with the total count and pagination columns.

    If ``page`` is ``None``, return the whole list ordered by id.
    """
    if list_name.startswith("dim_"):
        df = entries(load(spark, data_dir, "ref_lists"), list_name.removeprefix("dim_"))
    elif list_name in LISTED_TABLES:
        df = load(spark, data_dir, LISTED_TABLES[list_name])
    else:
        raise ValueError(
            f"a list is {', '.join(LISTED_TABLES)}, or dim_ and the name of a small dimension"
        )
    key = df.columns[0]
    return df.orderBy(key) if page is None else get_page(df, key, page, page_size)
