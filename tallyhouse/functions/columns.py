"""Column expression helpers for arrays, amounts and status codes."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    explode,
    from_json,
    lit,
    transform,
    when,
)


def size_or_zero(array_col: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(array_col), lit(0)).cast("bigint")


def whole(amount: Column) -> Column:
    """Round a decimal amount to a bigint for storage, with ties rounded away from zero."""
    return F.round(amount).cast("bigint")


def first_matching_code(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return coalesce(*(when(cond, code) for code, cond in conditions.items()))


def all_matching_codes(**conditions: Column) -> Column:
    """Return an array with the names of all true conditions."""
    return array_compact(
        array(*(when(cond, code) for code, cond in conditions.items()))
    )


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to a single literal that Spark constant-folds at plan time."""
    return from_json(lit(json.dumps(value)), data_type)


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it repeatedly."""
    return transform(array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap `value` so it is evaluated once per row, regardless of downstream references.

    Spark inlines a plain expression into every filter and lambda that references it, but does not
    inline through a generator. Use this for expensive expressions such as parsing.
    """
    return explode(array(value))
