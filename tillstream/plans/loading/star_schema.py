"""Sales star schema for dashboards: a narrow fact table and dimensions with stable surrogate keys."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillstream import schemas
from tillstream.operators.joins import LookupTable, null_safe_join
from tillstream.operators.ordering import checkpoint_row_order, with_row_index
from tillstream.reporting import ControlError, require_equal_counts
from tillstream.sinks.stores import FolderStore
from tillstream.sinks.versions import Batch

# Natural key columns per dimension. Shopper is last because only it grows with sales volume.
DIMENSIONS = {
    "mall": ("shopping_mall",),
    "category": ("category",),
    "payment": ("payment_method",),
    "shopper": ("customer_id", "gender", "age"),
}
SURROGATE_KEYS = tuple(f"{name}_key" for name in DIMENSIONS)
FACT_COLUMNS = ("invoice_no", "invoice_date", "quantity", "price")


def _build_schema(keys: tuple[str, ...], columns: tuple[str, ...]) -> StructType:
    key_fields = [StructField(key, LongType()) for key in keys]
    return StructType(key_fields + [schemas.SHOPPING_SCHEMA[name] for name in columns])


class Dimension:
    """An append-only dimension table with one row per distinct natural key, including nulls."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.key = f"{name}_key"
        self.columns = DIMENSIONS[name]
        self.store = FolderStore(
            spark, folder, f"dim_{name}", _build_schema((self.key,), self.columns)
        )

    def add_members(self, lines: DataFrame, batch: Batch) -> LookupTable:
        """Append new members with sequential surrogate keys and return a lookup by natural key."""
        if not self.store.holds(batch):
            self.store.append(self._new_members(lines), batch)
        return LookupTable(self.store.read(), *self.columns)

    def require_one_member_each(self, facts: DataFrame) -> None:
        """Check referential integrity: raise unless each fact matches exactly one dimension row."""
        unique_keys = (
            self.store.read().groupBy(self.key).count().filter(F.col("count") == 1)
        )
        if (
            invalid_key_count := facts.select(self.key)
            .distinct()
            .join(unique_keys, self.key, "left_anti")
            .count()
        ):
            raise ControlError(
                f"{invalid_key_count} values of {self.key} have no row or several"
            )

    def _new_members(self, lines: DataFrame) -> DataFrame:
        existing = self.store.read()
        new_members = null_safe_join(
            lines.select(*self.columns).distinct(), existing, self.columns, "left_anti"
        )
        indexed = with_row_index(checkpoint_row_order(new_members), self.key)
        return indexed.withColumn(self.key, F.col(self.key) + existing.count() + 1)


class SalesStarSchema:
    """The `fact_sales` and `dim_*` tables under a folder. Concurrent loads are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.dimensions = [Dimension(spark, folder, name) for name in DIMENSIONS]
        self.facts = FolderStore(
            spark, folder, "fact_sales", _build_schema(SURROGATE_KEYS, FACT_COLUMNS)
        )

    def load(self, lines: DataFrame, load_name: str) -> None:
        """Load invoice lines incrementally. Retries with the same `load_name` are idempotent.

        Dimensions are written before facts, so readers never see an orphaned foreign key.
        Raises unless every line produces one fact that matches exactly one row in each dimension.
        """
        batch = Batch(load_name)
        lines = facts = lines.select(schemas.SHOPPING_SCHEMA.names)
        with ThreadPoolExecutor(len(self.dimensions)) as pool:
            lookups = list(
                pool.map(lambda dim: dim.add_members(lines, batch), self.dimensions)
            )
            if not self.facts.holds(batch):
                for dim_lookup in lookups:
                    facts = dim_lookup.join(facts, "left")
                self.facts.append(facts, batch)
            loaded_facts = self.facts.read(batch)
            list(
                pool.map(
                    lambda dim: dim.require_one_member_each(loaded_facts),
                    self.dimensions,
                )
            )
        require_equal_counts(input_rows=lines.count(), facts=loaded_facts.count())

    def read(self) -> DataFrame:
        """Denormalize the facts into full invoice lines, keeping the four surrogate keys."""
        facts = self.facts.read()
        lookups = [LookupTable(dim.store.read(), dim.key) for dim in self.dimensions]
        # Join large dimensions first to avoid shuffling the small dimensions' string columns.
        for dim_lookup in sorted(lookups, key=lambda lookup: lookup.is_small):
            facts = dim_lookup.join(facts)
        return facts.select(*SURROGATE_KEYS, *schemas.SHOPPING_SCHEMA.names)
