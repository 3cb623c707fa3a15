"""A persisted copy of the database, with tables stored under ``<root>/<namespace>/<table>``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.model import SchemaMismatchError, get_table_spec
from clubstats.sources.stored import StoredTable, build_range_filter

LOAD_MODES = ("replace", "append")


class Warehouse:
    """The stored tables under ``root``, accessed by unqualified name or as ``namespace.table``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> StoredTable:
        spec = get_table_spec(name)
        return StoredTable(self.spark, f"{self.root}/{spec.namespace}/{spec.name}")

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def bulk_load(self, df: DataFrame, name: str, mode: str = "replace") -> StoredTable:
        """Load ``df`` into a table, replacing or appending to its contents.

        Nothing is written if ``df`` doesn't match the declared schema, or if the table would end up
        with a null or duplicate key.
        """
        if mode not in LOAD_MODES:
            raise ValueError(f"mode must be one of {LOAD_MODES}, not {mode!r}")
        spec = get_table_spec(name)
        table = self.table(name)
        df = spec.checked(df)
        keys = df.select(spec.key)
        if mode == "append" and table.exists():
            keys = keys.unionByName(
                table.read().where(build_range_filter(keys, spec.key)).select(spec.key)
            )
        violation = (
            keys.groupBy(spec.key)
            .count()
            .where(F.isnull(spec.key) | (F.col("count") > 1))
            .first()
        )
        if violation:
            raise SchemaMismatchError(
                f"{spec.qualified_name}: key {spec.key} = {violation[0]} is null or repeated"
            )
        return table.append(df) if mode == "append" else table.replace(df)
