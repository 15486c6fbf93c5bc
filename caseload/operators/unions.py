"""Schema alignment and unions for sources with different schemas."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from caseload.functions import ColumnOrName


def conform_to_schema(
    rows: DataFrame, schema: Mapping[str, str], /, **column_mapping: ColumnOrName | None
) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types.

    Each column defaults to the input column of the same name. ``column_mapping`` can override this
    with another column name, an expression, or None to fill the column with nulls.
    """
    if unknown_cols := column_mapping.keys() - schema.keys():
        raise ValueError(f"Not in the layout: {', '.join(sorted(unknown_cols))}")
    derived_cols, select_exprs = {}, []
    for name, data_type in schema.items():
        source = column_mapping.get(name, name)
        if source is not None and not isinstance(source, str):
            derived_cols[f"_{name}"], source = source, f"_{name}"
        value_expr = "NULL" if source is None else f"`{source}`"
        select_exprs.append(f"CAST({value_expr} AS {data_type}) AS `{name}`")
    return rows.withColumns(derived_cols).selectExpr(*select_exprs)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames that have the same columns and deduplicate, treating nulls as equal."""
    return reduce(DataFrame.unionByName, dfs).distinct()
