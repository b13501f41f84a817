"""Load, read and validate a star schema stored in the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from martspark.operators.calendars import build_date_dimension
from martspark.operators.dimensions import Dimension, resolve_surrogate_keys
from martspark.operators.integrity import KeyedTable, validate_keys
from martspark.operators.joins import star_join
from martspark.runtime import run_concurrently
from martspark.sources.tables import CommitMetadata, Table
from martspark.sources.warehouse import Warehouse

_DIMENSION_VERSIONS_KEY = "dimension_versions"


class StarSchema:
    """A fact table ``<name>/fact_sales`` with a dimension table ``<name>/dim_<x>`` for each ``<x>_key`` column.

    Each load overwrites its tables and writes their row counts to the run log. A reload may reassign surrogate
    keys, so the fact table's commit metadata pins the dimension versions it references, and joins always use them.
    Facts are written in source order, without a shuffle.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.name = name
        self.facts = warehouse.table(f"{name}/fact_sales")

    def dimension(self, name: str) -> Table:
        return self.warehouse.table(f"{self.name}/dim_{name}")

    def store(
        self, name: str, df: DataFrame, metadata: CommitMetadata | None = None
    ) -> DataFrame:
        return self.warehouse.refresh(f"{self.name}/{name}", df, metadata)

    def load_dimensions(
        self, members: Mapping[Dimension, DataFrame], dates_df: DataFrame | None = None
    ) -> dict[Dimension, DataFrame]:
        """Assign surrogate keys and write the dimensions concurrently, plus ``dim_date`` if ``dates_df`` is given."""

        def load_dimension(dimension: Dimension) -> DataFrame:
            return self.store(
                f"dim_{dimension.name}", dimension.with_keys(members[dimension])
            )

        tasks = [partial(load_dimension, dimension) for dimension in members]
        if dates_df is not None:
            tasks.append(lambda: self.store("dim_date", build_date_dimension(dates_df)))
        return dict(zip(members, run_concurrently(self.warehouse.spark, *tasks)))

    def load_facts(self, fact_df: DataFrame) -> DataFrame:
        """Overwrite the fact table with rows whose surrogate keys reference the current dimension versions."""
        dim_names = [
            column.removesuffix("_key")
            for column in fact_df.columns
            if column.endswith("_key")
        ]
        versions = {
            name: version.number
            for name in dim_names
            if (version := self.dimension(name).latest())
        }
        return self.store("fact_sales", fact_df, {_DIMENSION_VERSIONS_KEY: versions})

    def add_key(self, dimension: Dimension, members_df: DataFrame) -> DataFrame:
        """Add a dimension's surrogate key to the stored fact table; unmatched rows get a null key."""
        fact_df = resolve_surrogate_keys(
            self.facts.read().drop(dimension.key),
            {dimension: members_df},
            on_missing="null",
        )
        added_version = {
            dimension.name: self.dimension(dimension.name).version().number
        }
        return self.store(
            "fact_sales",
            fact_df,
            {
                _DIMENSION_VERSIONS_KEY: self.facts.note(_DIMENSION_VERSIONS_KEY)
                | added_version
            },
        )

    def read(self, *dimensions: Dimension) -> DataFrame:
        """Return the fact table joined to the given dimensions."""
        dim_dfs = {
            dimension.key: self._keyed_with(dimension.name) for dimension in dimensions
        }
        return star_join(self.facts.read(), dim_dfs)

    def verify(self, fact_key: str) -> None:
        """Raise if any table has duplicate primary keys or the fact table violates referential integrity."""
        foreign_keys = {
            f"{name}_key": name for name in self.facts.note(_DIMENSION_VERSIONS_KEY)
        }
        dim_tables = {
            name: KeyedTable(self._keyed_with(name), key)
            for key, name in foreign_keys.items()
        }
        validate_keys(
            {
                **dim_tables,
                "sales": KeyedTable(self.facts.read(), fact_key, foreign_keys),
            }
        )

    def _keyed_with(self, name: str) -> DataFrame:
        return self.dimension(name).read(self.facts.note(_DIMENSION_VERSIONS_KEY)[name])
