"""Helpers for combining tables by union. A union plus a group-by takes one shuffle where joins would take several."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date, date_col: str
) -> DataFrame:
    """Return one row per day of the inclusive range, to union with daily metrics so that days without data appear."""
    days = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return days.select(date_add(lit(start_date), col("id").cast("int")).alias(date_col))


def create_metadata_df(
    spark: SparkSession, records: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame of metadata, such as column names, without using a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, record)) for record in records], default=str
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(records_json), ArrayType(struct_type)))
    )
