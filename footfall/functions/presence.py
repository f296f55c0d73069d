"""Predicates for missing values. Unlike `DataFrame.dropna`, these are pushed down to the scan."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*col_names: str) -> Column:
    """Return whether all the given columns are non-null."""
    return reduce(and_, [F.col(col_name).isNotNull() for col_name in col_names])


def is_non_empty(col_name: str) -> Column:
    """Return whether the given string column is neither null nor empty."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")
