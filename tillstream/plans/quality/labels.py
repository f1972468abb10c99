"""Detect and standardize spelling variants that split a label into multiple dashboard groups."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.operators.columns import filter_not_null
from tillstream.operators.joins import LookupTable, can_broadcast
from tillstream.sources.tables import read_table
from tillstream.workspace import checkpointed

SHOPPING_LABEL_COLUMNS = ("gender", "category", "payment_method", "shopping_mall")


def label_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map each spelling in the label columns to its canonical (most frequent) variant.

    Variants differ only in leading or trailing spaces, case or Unicode normalization form.
    """

    # Spark has no built-in Unicode normalization. The UDF runs only on distinct spellings.
    @F.pandas_udf("string")
    def normalize_label(spellings: pd.Series) -> pd.Series:
        return spellings.str.strip(" ").str.upper().str.normalize("NFC")

    unpivoted = filter_not_null(
        df.unpivot([], list(columns), "column_name", "spelling"), "spelling"
    )
    counts = unpivoted.groupBy("column_name", "spelling").agg(
        F.count("*").alias("row_count")
    )
    variant_window = Window.partitionBy("column_name", "normal_form")
    canonical_spelling = F.min_by("spelling", F.struct(-F.col("row_count"), "spelling"))
    return counts.withColumn("normal_form", normalize_label("spelling")).select(
        *counts.columns,
        canonical_spelling.over(variant_window).alias("usual_spelling"),
        F.count("*").over(variant_window).alias("variant_count"),
    )


def standardize_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace labels with their canonical spelling and list the changed columns in `respelled`."""
    variants = label_variants(df, columns)
    corrections = checkpointed(
        variants.where(F.col("spelling") != F.col("usual_spelling"))
    )
    is_broadcastable = can_broadcast(corrections)
    canonical_cols = {name: f"_usual_{name}" for name in columns}
    result = df
    for name in columns:
        mapping = corrections.where(F.col("column_name") == name).select(
            "spelling", "usual_spelling"
        )
        result = LookupTable(
            mapping.toDF(name, canonical_cols[name]), name, is_small=is_broadcastable
        ).join(result, "left")
    changed_cols = [
        F.when(F.col(canonical_cols[name]).isNotNull(), name) for name in columns
    ]
    result = result.withColumns(
        {name: F.coalesce(canonical_cols[name], name) for name in columns}
    )
    return result.select(
        *df.columns, F.concat_ws(",", *changed_cols).alias("respelled")
    )


def shopping_label_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Map each mall, category, gender and payment method value to its canonical spelling."""
    return label_variants(
        read_table(spark, tables, "shopping_history"), SHOPPING_LABEL_COLUMNS
    )


def shopping_standard_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return invoice lines with standardized mall, category, gender and payment method labels."""
    return standardize_labels(
        read_table(spark, tables, "shopping_history"), SHOPPING_LABEL_COLUMNS
    )
