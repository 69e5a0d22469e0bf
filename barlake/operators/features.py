"""Features: one value per instrument, computed from its daily history and used to screen instruments.

A feature table has the instrument key columns and one column per feature. Spark column names are case-insensitive and
some names are reserved, so the feature name is stored in the column metadata when it differs from the column name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DataType,
    NumericType,
    StructField,
    StructType,
)

from barlake.errors import UnknownFeatureError
from barlake.functions.numbers import sum_or_zero
from barlake.operators.bars import filter_bar_type
from barlake.schemas import DAY_BAR, INSTRUMENT_COLUMNS, INSTRUMENT_SCHEMA, OHLCV

_NAME_KEY = "feature"


@dataclass(frozen=True)
class Feature:
    """A user-defined function of one instrument's history, and its Spark return type, such as ``"double"``.

    The function receives a pandas DataFrame of ``ts`` and the OHLCV columns, sorted by time. ``None`` and NaN results
    are converted to null.
    """

    name: str
    function: Callable[[pd.DataFrame], Any]
    result_type: str


def aggregate_features(bars: DataFrame, /, **expressions: Column) -> DataFrame:
    """Compute features from Spark aggregates over daily bars. Prefer this form, as it runs entirely in the JVM."""
    aggregates = [expression.alias(name) for name, expression in expressions.items()]
    return as_feature_table(
        filter_bar_type(bars, DAY_BAR).groupBy(*INSTRUMENT_COLUMNS).agg(*aggregates)
    )


def apply_features(bars: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Compute features defined as Python functions, using a single shuffle of the daily bars.

    Each group is one instrument's daily history, so it has at most one row per calendar day.
    """
    schema = StructType.fromDDL(INSTRUMENT_SCHEMA)
    for index, feature in enumerate(features):
        schema.add(f"_{index}", DataType.fromDDL(feature.result_type))
    arrow_schema = to_arrow_schema(schema)
    functions = [feature.function for feature in features]
    history_columns = ["ts", *OHLCV]

    def evaluate(instrument_key, daily_bars):
        sorted_bars = daily_bars.select(history_columns).sort_by("ts")
        history = pd.DataFrame(
            {name: sorted_bars[name].to_numpy() for name in history_columns}
        )
        values = [
            *(part.as_py() for part in instrument_key),
            *(function(history.copy()) for function in functions),
        ]
        arrays = [
            pa.array([value], field.type, from_pandas=True)
            for value, field in zip(values, arrow_schema)
        ]
        return pa.table(arrays, schema=arrow_schema)

    histories = filter_bar_type(bars, DAY_BAR).select(
        *INSTRUMENT_COLUMNS, *history_columns
    )
    values = histories.groupBy(*INSTRUMENT_COLUMNS).applyInArrow(evaluate, schema)
    return as_feature_table(
        values.toDF(*INSTRUMENT_COLUMNS, *(feature.name for feature in features))
    )


def as_feature_table(values: DataFrame, taken: Collection[str] = ()) -> DataFrame:
    """Convert each column except the first ``source``, ``asset_type`` and ``symbol`` to a feature of the same name.

    Column names are sanitized by replacing everything but ASCII letters and digits with underscores. Underscores are
    then appended until the name no longer collides, ignoring case, with another column or a name in ``taken``. Given
    ``Beta`` and ``beta``, both get a suffix, so a condition on the ambiguous name fails instead of reading the wrong one.
    """
    key_indices = [values.columns.index(name) for name in INSTRUMENT_COLUMNS]
    names = {
        index: _get_feature_name(field)
        for index, field in enumerate(values.schema)
        if index not in key_indices
    }
    if len(set(names.values())) < len(names):
        raise ValueError(f"a feature name is given twice among {list(names.values())}")
    columns = [
        F.col(f"_{index}").alias(name)
        for index, name in zip(key_indices, INSTRUMENT_COLUMNS)
    ]
    sanitized_names = [re.sub(r"(?a)\W", "_", name) for name in names.values()]
    ambiguous_names = [
        name
        for name, count in Counter(map(str.lower, sanitized_names)).items()
        if count > 1
    ]
    reserved_names = {
        name.lower() for name in [*INSTRUMENT_COLUMNS, *taken, *ambiguous_names, ""]
    }
    for (index, name), column in zip(names.items(), sanitized_names):
        while column.lower() in reserved_names:
            column += "_"
        reserved_names.add(column.lower())
        columns.append(
            F.col(f"_{index}").alias(
                column, metadata={} if column == name else {_NAME_KEY: name}
            )
        )
    return values.toDF(*(f"_{index}" for index in range(len(values.columns)))).select(
        *columns
    )


def feature_names(table: DataFrame) -> list[str]:
    return list(_fields(table))


def feature_column(table: DataFrame, name: str) -> Column:
    """Look up a feature's column by its exact name, for use in a filter condition."""
    return F.col(_get_feature_field(table, name).name)


def merge_features(
    table: DataFrame, values: DataFrame, keep_all: bool = False
) -> DataFrame:
    """Merge features into a table, replacing existing features with exactly the same name.

    Uses an inner join on the instrument key, or a full outer join if ``keep_all`` is set.
    """
    table, new_names = as_feature_table(table), feature_names(as_feature_table(values))
    retained_columns = [
        field.name for name, field in _fields(table).items() if name not in new_names
    ]
    new_features = as_feature_table(values, taken=retained_columns)
    return as_feature_table(
        table.select(*INSTRUMENT_COLUMNS, *retained_columns).join(
            new_features, INSTRUMENT_COLUMNS, "full" if keep_all else "inner"
        )
    )


def screen_by_feature(
    df: DataFrame, table: DataFrame, screen: str | Column
) -> DataFrame:
    """Filter ``df`` to the instruments that pass a screen.

    ``screen`` is either a condition on the feature table or a feature name. A boolean feature passes when it is true,
    and any other feature passes when it is not null.
    """
    table = as_feature_table(table)
    condition = (
        _screen_condition(_get_feature_field(table, screen))
        if isinstance(screen, str)
        else screen
    )
    return df.join(table.where(condition), INSTRUMENT_COLUMNS, "left_semi")


def evaluate_screens(tables: Sequence[DataFrame], bars: DataFrame) -> DataFrame:
    """Evaluate every feature in ``tables`` as a screen.

    Returns one row per instrument and ``feature``, with the feature's ``kind``, its numeric ``value``, whether the
    screen ``selected`` the instrument, and ``n_bars``, the number of daily bars the screen returns for it.
    """

    def pack_features(table: DataFrame) -> DataFrame:
        structs = F.array(
            *(_cell(name, field) for name, field in _fields(table).items())
        )
        typed_structs = structs.cast(
            "array<struct<feature string, kind string, value double, selected boolean>>"
        )
        return table.select(*INSTRUMENT_COLUMNS, typed_structs.alias("cells"))

    bar_counts = filter_bar_type(bars, DAY_BAR).groupBy(*INSTRUMENT_COLUMNS).count()
    joined = reduce(
        DataFrame.union, map(pack_features, map(as_feature_table, tables))
    ).join(bar_counts, INSTRUMENT_COLUMNS, "left")
    n_bars = F.zeroifnull(F.when(F.col("selected"), F.col("count")))
    return (
        joined.select(*INSTRUMENT_COLUMNS, F.inline("cells"), "count")
        .withColumn("n_bars", n_bars)
        .drop("count")
    )


def summarize_features(tables: Sequence[DataFrame], bars: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`evaluate_screens` by source and feature. True counts as 1 in ``total``."""
    return (
        evaluate_screens(tables, bars)
        .groupBy("source", "feature", "kind")
        .agg(
            F.count("symbol").alias("n_instruments"),
            sum_or_zero("value").alias("total"),
            F.count_if("selected").alias("n_selected"),
            F.sum("n_bars").alias("n_bars"),
        )
    )


def _get_feature_name(field: StructField) -> str:
    return field.metadata.get(_NAME_KEY, field.name)


def _fields(table: DataFrame) -> dict[str, StructField]:
    return {
        _get_feature_name(field): field
        for field in table.schema
        if field.name not in INSTRUMENT_COLUMNS
    }


def _get_feature_field(table: DataFrame, name: str) -> StructField:
    if name not in (fields := _fields(table)):
        raise UnknownFeatureError(
            f"unknown feature {name!r}; stored features: {list(fields)}"
        )
    return fields[name]


def _cell(name: str, field: StructField) -> Column:
    if isinstance(field.dataType, NumericType):
        kind = "number"
    else:
        kind = "mixed" if _is_mixed_type(field) else field.dataType.simpleString()
    value = F.coalesce(
        *(part.try_cast("double") for part in _split_feature_value(field))
    )
    is_summable = kind in ("number", "boolean", "mixed")
    return F.struct(
        F.lit(name),
        F.lit(kind),
        value if is_summable else F.lit(None).cast("double"),
        _screen_condition(field),
    )


def _screen_condition(field: StructField) -> Column:
    boolean_value, other_value = _split_feature_value(field)
    return F.coalesce(boolean_value, other_value.isNotNull())


def _split_feature_value(field: StructField) -> tuple[Column, Column]:
    """Split a feature into its boolean and non-boolean values."""
    value = F.col(field.name)
    if _is_mixed_type(field):
        return value.flag, value.number
    return (
        (value, F.lit(None))
        if field.dataType == BooleanType()
        else (F.lit(None), value)
    )


def _is_mixed_type(field: StructField) -> bool:
    """Return whether a migrated feature was boolean in some source files and numeric in others."""
    return isinstance(field.dataType, StructType) and field.dataType.names == [
        "flag",
        "number",
    ]
