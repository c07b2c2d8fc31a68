"""One spelling for each value: the commonest among those that differ in case, spaces or Unicode form only."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from thali.operators.quality import deduplicate
from thali.operators.sized_join import sized_join
from thali.schemas import ORDER_COLUMNS, TEXT_COLUMNS


@F.pandas_udf(StringType())
def match_form(values: pd.Series) -> pd.Series:
    """Composed Unicode, lower case, no outer spaces and single inner ones: equal for values that are alike."""
    return values.map(lambda v: re.sub(" +", " ", unicodedata.normalize("NFC", v).lower()).strip(" "))


def replaced_spellings(clean: DataFrame) -> DataFrame:
    """(column_name, spelling, standard) of every value that has a commoner spelling; ties go to the smallest in code-point order.

    Python sees each distinct value once, not the orders.
    """
    pairs = ", ".join(f"'{c}', {c}" for c in TEXT_COLUMNS)
    values = clean.select(F.expr(f"stack({len(TEXT_COLUMNS)}, {pairs}) as (column_name, spelling)")).where("spelling IS NOT NULL")
    counted = values.groupBy("column_name", "spelling").agg((-F.count(F.lit(1))).alias("_n")).withColumn("_form", match_form("spelling"))
    alike = counted.groupBy("column_name", "_form").agg(F.min(F.struct("_n", "spelling")).alias("_first"), F.collect_set("spelling").alias("_all"))
    return alike.select("column_name", F.explode("_all").alias("spelling"), F.col("_first.spelling").alias("standard")).where("spelling <> standard")


def standardise_orders(clean: DataFrame, replaced: DataFrame) -> DataFrame:
    """Distinct orders after every text value was replaced as ``replaced`` says."""
    for c in TEXT_COLUMNS:
        other = replaced.where(F.col("column_name") == c).select(F.col("spelling").alias(c), F.col("standard").alias("_standard"))
        clean = sized_join(clean, other, [c], "left").withColumn(c, F.coalesce("_standard", c)).drop("_standard")
    return deduplicate(clean, ORDER_COLUMNS)
