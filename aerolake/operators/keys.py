"""Dense surrogate keys over a total order, without a single-partition window."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dense_id(df: DataFrame, order_by: list[Column], blocks: dict[str, Column], name: str = "id",
             between: tuple[int, int] | None = None) -> DataFrame:
    """Number rows 1..N in ``order_by`` order; fully equal rows get consecutive ids.

    A global ``row_number`` would pull every row into one task. Instead rows are
    numbered inside blocks and each block starts after the rows of all earlier ones.
    ``blocks`` names the expressions that make up a block. They must follow the
    order, nulls last, and have few values next to the rows, since the running count
    over blocks is made in one task. Counting reads only the columns of the blocks.

    A block that is made of columns of ``df``, under their own names, leaves its rows
    together: grouping by those columns and others then needs no further shuffle.

    ``between`` asks for the rows with ids from the first to the second number only.
    Then no more than the blocks that hold such ids are sorted and numbered.
    """
    named, keys = df.withColumns(blocks), list(blocks)
    before = Window.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (named.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    if between:
        starts = starts.where((F.col("_before") < between[1]) & (F.col("_before") + F.col("_n") >= between[0]))
        asked = starts.select(*[F.col(k).alias(f"{k}_asked") for k in keys])
        named = named.join(asked, reduce(and_, [F.col(k).eqNullSafe(F.col(f"{k}_asked")) for k in keys]), "left_semi")
    # The count of earlier rows leads its block as a row of its own, and the rows count on from it.
    # A join would shuffle and sort all rows once more: its null-safe keys are not those of the window.
    block = (Window.partitionBy(*keys).orderBy(F.col("_before").asc_nulls_last(), *order_by)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = (named.unionByName(starts.drop("_n"), allowMissingColumns=True)
                .withColumn(name, F.sum(F.coalesce("_before", F.lit(1))).over(block))
                .where("_before IS NULL").select(*df.columns, name))
    return numbered.where(F.col(name).between(*between)) if between else numbered
