"""Integrity checks for loaded tables, since Parquet does not enforce constraints."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubstats.model import TABLES, get_table_spec
from clubstats.sources.database import Database
from clubstats.sources.warehouse import Warehouse


def find_orphan_rows(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return the rows of ``child_df`` whose non-null ``foreign_key`` has no match in ``parent_df``."""
    parent_keys = parent_df.select(F.col(parent_key).alias(foreign_key))
    return (
        child_df.where(F.isnotnull(foreign_key))
        .join(parent_keys, foreign_key, "left_anti")
        .select(*child_df.columns)
    )


def find_foreign_key_violations(db: Database | Warehouse) -> DataFrame:
    """Check every declared foreign key in the database and return one row per violation."""
    violation_dfs = [
        find_orphan_rows(
            db[spec.name],
            foreign_key,
            db[parent_table],
            get_table_spec(parent_table).key,
        ).select(
            F.lit(spec.name).alias("child_table"),
            F.col(spec.key).alias("row_id"),
            F.lit(foreign_key).alias("column_name"),
            F.col(foreign_key).alias("missing_id"),
        )
        for spec in TABLES
        for foreign_key, parent_table in spec.references.items()
    ]
    return reduce(DataFrame.unionByName, violation_dfs)


def build_column_catalogue(db: Database | Warehouse) -> DataFrame:
    """Return the data type, row count and null count of every column, scanning each table once."""

    def profile_table(table_name: str) -> DataFrame:
        df = db[table_name]
        column_stats = [
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(ordinal).alias("ordinal"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("n_rows"),
                F.count_if(F.isnull(column)).alias("n_null"),
            )
            for ordinal, (column, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return reduce(
        DataFrame.unionByName, (profile_table(spec.qualified_name) for spec in TABLES)
    )
