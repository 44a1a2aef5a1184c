"""Skew-tolerant window functions (lag, lead, row number, running maximum).

A window partitioned by key sends all rows for that key to one task. To avoid this, each key's rows are
split into consecutive blocks. Windows run within each block, and the carry-over from preceding blocks
is computed from one summary row per block and joined back.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# One hour: each block holds at most 3,600 versions of a file, and each key has 8,760 blocks per year.
BLOCK_SECONDS = 3600


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``key`` and sorted by ``order``, which must be unique within each key.

    ``block`` is a SQL expression that must be non-decreasing along ``order``. Omit it only if every key is
    known to have few rows. When set, the input is read twice, so materialize expensive inputs first.
    """

    key: Sequence[str]
    order: Sequence[str]
    block: str | None = None
    descending: bool = False

    @classmethod
    def by_time(
        cls, key: Sequence[str], timestamp_col: str, *tie_breakers: str
    ) -> Timeline:
        """Create a timeline ordered by a timestamp column, in blocks of :data:`BLOCK_SECONDS`."""
        return cls(
            key,
            (timestamp_col, *tie_breakers),
            f"unix_seconds({timestamp_col}) DIV {BLOCK_SECONDS}",
        )

    def reversed(self) -> Timeline:
        return replace(self, descending=not self.descending)

    def with_previous(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Add the previous row's value of a non-nullable ``column``, or null for each key's first row."""
        last_value = (F.min_by if self.descending else F.max_by)(
            column, F.struct(*self.order)
        )
        return self._look_back(df, name, F.col(column), last_value, _lag, F.coalesce)

    def with_next(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Add the next row's value of a non-nullable ``column``, or null for each key's last row."""
        if self.block is None:
            return df.withColumn(
                name, F.lead(column).over(self._window(self.key, self.order))
            )
        return self.reversed().with_previous(df, column, name)

    def with_earlier_max(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the running maximum of ``value``, excluding the current row and ignoring nulls."""
        return self._look_back(
            df, name, value, F.max(value), _preceding_max, F.greatest
        )

    def with_earlier_sum(self, df: DataFrame, column: str, name: str) -> DataFrame:
        """Add the running sum of a non-nullable ``column``, excluding the current row (0 for each key's first row)."""
        return self._look_back(
            df,
            name,
            F.col(column),
            F.sum(column),
            _preceding_sum,
            lambda x, carry: x + carry,
        )

    def with_position(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        numbered_df = self._look_back(
            df, name, F.lit(1), F.count("*"), _preceding_sum, lambda x, carry: x + carry
        )
        return numbered_df.withColumn(name, F.col(name) + 1)

    def _window(
        self, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> WindowSpec:
        return Window.partitionBy(*partition_by).orderBy(
            *(map(F.desc, order_by) if self.descending else order_by)
        )

    def _look_back(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        block_agg: Column,
        window_fn: Callable[[Column, WindowSpec], Column],
        combine_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        if self.block is None:
            return df.withColumn(
                name, window_fn(value, self._window(self.key, self.order))
            )
        blocked_df = df.withColumns(
            {
                "_key": F.struct(*self.key),
                "_block": F.struct(F.expr(self.block).alias("at")),
            }
        )
        carry_df = (
            blocked_df.groupBy("_key", "_block")
            .agg(block_agg.alias("_carried"))
            .withColumn(
                "_carried",
                window_fn(F.col("_carried"), self._window(["_key"], ["_block"])),
            )
        )
        windowed_df = blocked_df.withColumn(
            name, window_fn(value, self._window(["_key", "_block"], self.order))
        )
        return (
            windowed_df.join(carry_df, ["_key", "_block"])
            .withColumn(name, combine_fn(F.col(name), F.col("_carried")))
            .drop("_key", "_block", "_carried")
        )


def _lag(value: Column, window: WindowSpec) -> Column:
    return F.lag(value).over(window)


def _preceding_max(value: Column, window: WindowSpec) -> Column:
    return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _preceding_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
