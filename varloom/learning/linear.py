"""A linear model over named columns, stored as a table and scored as a column expression."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from varloom.functions.values import total
from varloom.operators.names import collect_listing, create_local_df
from varloom.sinks.stores import TableStore

_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: Mapping[str, float] = field(default_factory=dict)

    def value(self) -> Column:
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return total(terms) + self.intercept

    def save(self, store: TableStore) -> None:
        rows = [(_INTERCEPT, self.intercept), *self.weights.items()]
        store.write(
            create_local_df(
                store.spark, rows, "feature string, weight double"
            ).coalesce(1)
        )

    @classmethod
    def load(cls, store: TableStore) -> LinearModel:
        weights = dict(collect_listing(store.read(), "model weights"))
        return cls(weights.pop(_INTERCEPT), weights)
