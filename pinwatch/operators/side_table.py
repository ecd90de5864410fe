"""Lookup tables for joining per-group results, such as thresholds or centroids, back to the rows."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, inline
from pyspark.sql.types import ArrayType

from pinwatch.functions.columns import typed_literal
from pinwatch.workspace import checkpoint

# Lookup table rows hold a few dozen numbers at most, so this caps a broadcast at about 20 MB.
BROADCAST_ROWS = 50_000


class LookupTable:
    """Materializes a DataFrame of statistics once and picks a join strategy by row count.

    Tables of up to `BROADCAST_ROWS` rows are broadcast, which avoids shuffling the large side and
    is unaffected by skew. Larger tables stay distributed and use a shuffle join, where adaptive
    query execution splits skewed partitions. Set `may_be_large` to checkpoint the table before the
    size check, so that it is not recomputed if it exceeds the limit.
    """

    def __init__(self, statistics: DataFrame, may_be_large: bool = False) -> None:
        source = checkpoint(statistics) if may_be_large else statistics
        head = source.limit(BROADCAST_ROWS + 1).toArrow()
        self._local = head if head.num_rows <= BROADCAST_ROWS else None
        self._source = source if self.is_small or may_be_large else checkpoint(source)

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast limit."""
        return self._local is not None

    @cached_property
    def frame(self) -> DataFrame:
        """The materialized table as a DataFrame."""
        if not self.is_small:
            return self._source
        return self._source.sparkSession.createDataFrame(self._local)

    def any(self, column: str) -> bool:
        """Return whether a boolean column is true in any row."""
        if self.is_small:
            return any(self._local[column].to_pylist())
        return not self.frame.where(column).isEmpty()

    def all(self, column: str) -> bool:
        """Return whether a boolean column is true in every row, ignoring nulls."""
        if self.is_small:
            return False not in self._local[column].to_pylist()
        return self.frame.where(~col(column)).isEmpty()

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return self.is_small and self._local.num_rows == 0

    def onto(
        self, df: DataFrame, by: Sequence[str] = (), how: str = "inner"
    ) -> DataFrame:
        """Join this table to `df`, using `by` as the join key.

        Without `by`, the statistics apply to all of `df` and are inlined in the plan as a literal.
        """
        if by:
            lookup = broadcast(self.frame) if self.is_small else self.frame
            return df.join(lookup, list(by), how)
        if not self.is_small:
            raise ValueError(
                "a side table this large needs grouping columns to be joined on"
            )
        rows = typed_literal(self._local.to_pylist(), ArrayType(self._source.schema))
        return df.select("*", inline(rows))
