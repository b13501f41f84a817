"""JDBC writes and partitioned reads for relational databases."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

URL_SETTING = "spark.martspark.jdbc.url"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``connections`` limits how many tasks access the database concurrently."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Return the database at ``spark.martspark.jdbc.url``, defaulting to Spark's embedded in-memory Derby.

        In-memory Derby is confined to a single JVM, so it only works in local mode.
        """
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls(url)
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {URL_SETTING}: executors cannot reach an in-memory database."
            )
        spark._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", os.devnull
        )
        return cls("jdbc:derby:memory:martspark;create=true", connections=4)

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Overwrite the table, creating it if it does not exist. Each task commits once, on completion."""
        options = {
            "truncate": "true",
            "batchsize": "10000",
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(self.url, table, "overwrite", {**options, **self.properties})

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        partition_column: str,
        split_points: Sequence[int] | None = None,
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on an integer column. Each row is read exactly once.

        ``split_points`` are the partition boundaries, by default evenly spaced between the column's min and max.
        """
        column = f'"{partition_column}"'
        boundaries = sorted(
            set(
                self._even_cuts(spark, table, column)
                if split_points is None
                else split_points
            )
        )
        predicates = [
            f"{column} >= {low} AND {column} < {high}"
            for low, high in zip(boundaries, boundaries[1:])
        ]
        predicates += (
            [
                f"{column} < {boundaries[0]} OR {column} IS NULL",
                f"{column} >= {boundaries[-1]}",
            ]
            if boundaries
            else ["1 = 1"]
        )
        return spark.read.jdbc(
            self.url,
            table,
            predicates=predicates,
            properties={"fetchsize": "10000", **self.properties},
        )

    def _even_cuts(self, spark: SparkSession, table: str, column: str) -> list[int]:
        bounds_query = f"(SELECT min({column}) AS lowest, max({column}) AS highest FROM {table}) bounds"
        min_value, max_value = spark.read.jdbc(
            self.url, bounds_query, properties=dict(self.properties)
        ).first()
        if min_value is None:
            return []
        return [
            min_value + (max_value - min_value) * index // self.connections
            for index in range(1, self.connections)
        ]
