"""Helpers for building and reshaping DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


class Ranking(NamedTuple):
    """A report's sort order: measures descending, then key columns ascending."""

    measures: Sequence[str]
    key: Sequence[str]

    def sort(self, df: DataFrame) -> DataFrame:
        """Sort the DataFrame in this order, with null measures last."""
        return df.orderBy(*map(F.desc, self.measures), *self.key)

    def sql(self) -> str:
        """Return the equivalent SQL ``ORDER BY`` clause."""
        return "ORDER BY " + ", ".join(
            [*(f"{name} DESC" for name in self.measures), *self.key]
        )


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame of strings and numbers.

    Unlike ``createDataFrame``, this needs no Python worker.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows]
    )
    records = F.from_json(F.lit(records_json), ArrayType(schema))
    return spark.range(0, 1, numPartitions=1).select(F.inline(records))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column with each row's source name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def summary_rows(df: DataFrame, row_specs: Iterable[Mapping[str, str]]) -> DataFrame:
    """Compute one summary row per spec in a single scan.

    Each spec maps column names to SQL literals or aggregate expressions.
    """
    structs = (
        ", ".join(f"{sql} AS {name}" for name, sql in spec.items())
        for spec in row_specs
    )
    structs_sql = ", ".join(f"struct({fields})" for fields in structs)
    return df.selectExpr(f"array({structs_sql}) AS records").select(F.inline("records"))


def count_by(df: DataFrame, *keys: Column | str, name: str = "row_count") -> DataFrame:
    """Count the rows per group into a column called ``name``."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; the result is false if there are none."""
    return reduce(lambda left, right: left | right, conditions, F.lit(False))
