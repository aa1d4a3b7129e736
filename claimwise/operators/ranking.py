"""First row per key under a total order, in batch and incremental form.

Staging keeps one row per key: the one that sorts first under an ordering
that ends with every remaining column, so the winner never depends on input
order. The same rule is expressed two ways:

* ``first_rows`` ranks with ``row_number`` over a window; Catalyst turns the
  ``rank == 1`` filter into a ``WindowGroupLimit``.
* ``winner_struct`` builds one struct whose maximum is the winner, so the rule
  can run as an aggregation: in a streaming state store, or when merging a
  new batch into a stored table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwise.functions.columns import blank, reversed_text


@dataclass(frozen=True)
class WinnerRule:
    """Keys, then the ordering: (column, descending) pairs, most significant first.

    Columns of a text rule are compared as text with NULL read as ''.
    """

    keys: tuple[str, ...]
    order: tuple[tuple[str, bool], ...]

    def window_order(self, text: bool) -> list[Column]:
        out = []
        for name, descending in self.order:
            c = blank(name) if text else F.col(name)
            out.append(c.desc_nulls_last() if descending else c.asc_nulls_last())
        return out

    def winner_struct(self, payload: Sequence[str]) -> Column:
        """A struct whose maximum over a group is the winning row (text rules)."""
        fields = []
        for i, (name, descending) in enumerate(self.order):
            fields.append((blank(name) if descending else reversed_text(name)).alias(f"o{i}"))
        fields.append(F.struct(*[F.col(c) for c in payload]).alias("row"))
        return F.struct(*fields)


def rule_with_rest(keys: Sequence[str], leading: Sequence[tuple[str, bool]],
                   columns: Sequence[str]) -> WinnerRule:
    """The leading order, then every other column ascending in table order."""
    taken = set(keys) | {name for name, _ in leading}
    rest = tuple((c, False) for c in columns if c not in taken)
    return WinnerRule(tuple(keys), tuple(leading) + rest)


def first_rows(df: DataFrame, rule: WinnerRule, text: bool = True) -> DataFrame:
    """Keep the first row of every key group under ``rule``.

    ``text=False`` orders by the columns as they are (NULLs last), for input
    whose text cells are already blank-filled.
    """
    w = Window.partitionBy(*[F.col(k) for k in rule.keys]).orderBy(*rule.window_order(text))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
