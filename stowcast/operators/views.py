"""Apply all planner views to a table in a single join.

A view has three filter lists (categories, brands, warehouses) and a week range. Testing every row
against every view would require a cross join. Instead, each view is indexed by the values of its
most selective list, or by its months if it has no list, and each row looks up its own warehouse,
brand, category and month. This gives an equi-join on one hashed join key, ``anchor``, which pairs
each row only with candidate views.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowcast.functions.dates import MONTH_STARTS
from stowcast.functions.metrics import DEFAULT_CAPACITY_CBM
from stowcast.operators.joins import broadcast_if_small
from stowcast.schema import WEEK

# Maps each series key to the view's filter list column, most selective first.
_VIEW_FILTER_COLUMNS = {
    "whseid": "warehouses",
    "brand": "brands",
    "category": "categories",
}


def select_by_views(df: DataFrame, views: DataFrame) -> DataFrame:
    """Return one row per view and matching row of ``df``, with ``view_id`` as the first column.

    Filter lists use exact string matching; a null list matches everything and an empty list
    nothing. The week range is inclusive. The view index is counted eagerly and broadcast if it is
    small, and only weeks within the overall range of the views are read.
    """
    entries = views.select("*", *_explode_view_entries())
    view_index = entries.select(
        "view_id", "week_from", "week_to", *_view_join_columns()
    )
    week_bounds = F.unix_date(F.min("week_from")), F.unix_date(F.max("week_to"))
    entry_count, *epoch_days = view_index.agg(F.count("*"), *week_bounds).first()
    in_week_range = F.col(WEEK).between(
        *(F.date_from_unix_date(F.lit(day)) for day in epoch_days)
    )
    keyed_rows = df.filter(in_week_range).select("*", _row_join_keys())
    candidates = keyed_rows.join(broadcast_if_small(view_index, entry_count), "anchor")
    return candidates.filter(_matches_view_filters()).select("view_id", *df.columns)


def build_network_view(
    weekly: DataFrame, capacity: float = DEFAULT_CAPACITY_CBM
) -> DataFrame:
    """Build a single-row views table that selects every series and week of ``weekly``."""
    return weekly.agg(
        F.lit(1).cast("bigint").alias("view_id"),
        F.lit("Whole network").alias("view_name"),
        *(
            F.lit(None).cast("array<string>").alias(name)
            for name in _VIEW_FILTER_COLUMNS.values()
        ),
        F.min(WEEK).alias("week_from"),
        F.max(WEEK).alias("week_to"),
        F.lit(float(capacity)).alias("cbm_capacity"),
    )


def _hash_join_key(column_name: str, value: Column) -> Column:
    """Hash the value and encode its column in the low two bits, so a row joins a view at most once."""
    return F.shiftleft(F.xxhash64(value), 2) + [*_VIEW_FILTER_COLUMNS, WEEK].index(
        column_name
    )


@cache
def _explode_view_entries() -> tuple[Column, ...]:
    """Return a view's index column (``filed_by``) and its distinct values, exploded as ``entry``."""
    first_month, last_month = (
        MONTH_STARTS.number(F.col(bound)) for bound in ("week_from", "week_to")
    )
    months = F.sequence(first_month, last_month).cast("array<string>")
    filtered_keys = [
        F.when(F.isnotnull(name), key) for key, name in _VIEW_FILTER_COLUMNS.items()
    ]
    return (
        F.coalesce(*filtered_keys, F.lit(WEEK)).alias("filed_by"),
        F.explode(
            F.array_distinct(F.coalesce(*_VIEW_FILTER_COLUMNS.values(), months))
        ).alias("entry"),
    )


@cache
def _view_join_columns() -> tuple[Column, ...]:
    """Return an entry's join key and the filter lists, with the indexed list narrowed to that entry."""
    index_column = F.col("filed_by")
    entry = F.col("entry")
    join_keys = [
        F.when(index_column == key, _hash_join_key(key, entry))
        for key in _VIEW_FILTER_COLUMNS
    ]
    filter_lists = [
        F.when(index_column == key, F.array(entry)).otherwise(F.col(name)).alias(name)
        for key, name in _VIEW_FILTER_COLUMNS.items()
    ]
    return (
        F.coalesce(*join_keys, _hash_join_key(WEEK, entry.try_cast("long"))).alias(
            "anchor"
        ),
        *filter_lists,
    )


@cache
def _row_join_keys() -> Column:
    """Explode a row into its four join keys: warehouse, brand, category and month."""
    month_key = _hash_join_key(WEEK, MONTH_STARTS.number(F.col(WEEK)))
    return F.explode(
        F.array(
            *(_hash_join_key(key, F.col(key)) for key in _VIEW_FILTER_COLUMNS),
            month_key,
        )
    ).alias("anchor")


@cache
def _matches_view_filters() -> Column:
    condition = F.col(WEEK).between(F.col("week_from"), F.col("week_to"))
    for key, name in _VIEW_FILTER_COLUMNS.items():
        condition &= F.isnull(name) | F.array_contains(name, F.col(key))
    return condition
