"""Boolean predicates over multiple columns."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return true where all of the given columns are non-null."""
    return reduce(operator.and_, map(F.isnotnull, column_names))
