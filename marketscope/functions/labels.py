"""Helpers for bucketing values and exploding a row into multiple labelled rows."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketscope.functions.numeric import ColumnOrName, as_column


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator expression that emits ``rows`` for each input row. Values can be literals or columns."""
    return F.inline(
        F.array(
            *[
                F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )


def get_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in conditions.items()])
    )


@dataclass(frozen=True)
class Buckets:
    """Contiguous labelled intervals defined by ``edges``. A last edge of ``None`` makes the top bucket unbounded.

    ``closed`` specifies which side of each interval is inclusive.
    """

    edges: tuple[float | None, ...]
    labels: tuple[str, ...]
    closed: Literal["left", "right"]

    def __post_init__(self) -> None:
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError("buckets need one more edge than labels")

    def rows(self) -> list[dict[str, Any]]:
        """Return one dict per bucket with ``bucket_order`` (1-based), ``bucket``, ``low`` and ``high``."""
        ranges = enumerate(zip(self.labels, self.edges, self.edges[1:]), start=1)
        return [
            {"bucket_order": n, "bucket": label, "low": low, "high": high}
            for n, (label, low, high) in ranges
        ]

    def order_of(self, value: ColumnOrName) -> Column:
        """Return the ``bucket_order`` of the bucket containing the value, or null if there is none."""
        value = as_column(value)

        def within_upper_bound(edge: float | None) -> Column:
            if edge is None:
                return value.isNotNull()
            return value < edge if self.closed == "left" else value <= edge

        bucket_order = F.when(within_upper_bound(self.edges[0]), None)
        for index, edge in enumerate(self.edges[1:], start=1):
            bucket_order = bucket_order.when(within_upper_bound(edge), index)
        return bucket_order.alias("bucket_order")

    def label_of(self, value: ColumnOrName) -> Column:
        """Return the ``bucket`` label of the bucket containing the value, or null if there is none."""
        return F.try_element_at(F.lit(list(self.labels)), self.order_of(value)).alias(
            "bucket"
        )
