"""Row numbers over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.session import run_dir


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with each row's position by ``order``, from 1.

    The rows are dealt to tasks by ranges of the order and sorted there.  They
    are written once, so that their places stay the same; the rows in earlier
    ranges are then added from a table with one row per task.  Rows that are
    equal in the order come in any sequence.
    """
    folder = run_dir(df.sparkSession, "positions")
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    placed.write.parquet(folder)
    # The upper bits of a place are the task, the lower 33 count its rows.
    task = F.shiftright("_place", 33)
    written = df.sparkSession.read.schema(placed.schema).parquet(folder).withColumn("_task", task)
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = written.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))
    tasks = tasks.select("_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.col("_place") - F.shiftleft("_task", 33)
    return written.join(F.broadcast(tasks), "_task").withColumn(name, F.col("_before") + within + 1).drop("_task", "_place", "_before")
