"""Small headed lookups and run parameters kept in tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unitlens.functions.text import clean_text
from unitlens.sources.tables import SCHEMAS

GLOSSARY_SCHEMA = SCHEMAS["glossary"]


def load_lookup(spark: SparkSession, path: str, schema: T.StructType = GLOSSARY_SCHEMA) -> DataFrame:
    """A headed CSV lookup (such as the report glossary) read with a declared schema."""
    return spark.read.schema(schema).option("header", True).csv(path)


def resolve_parameter(params: DataFrame, name: str, name_col: str = "parameter_name",
                      value_col: str = "parameter_value_text") -> Column:
    """A run parameter as a scalar column; the query fails unless exactly one value exists.

    The parameter table is filtered and reduced on the cluster; the value is
    attached to the plan as a scalar subquery, never collected to the driver.
    """
    vals = params.filter(F.col(name_col) == F.lit(name)).select(clean_text(value_col).alias("v")).distinct()
    checked = vals.agg(F.when(F.count(F.lit(1)) == 1, F.max("v"))
                       .otherwise(F.raise_error(F.lit(f"parameter {name} must have exactly one value")))
                       .alias("v"))
    return checked.scalar()
