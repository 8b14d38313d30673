"""Physical-plan checks over every batch job.

* No Python evaluation node: cleaning, models and tests are JVM expressions.
* No window without partition keys over table-sized rows: such a window
  runs in one task, so its input must already be reduced to a handful of
  rows per group (an aggregate, a top-k or a small checkpointed table).
"""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import DataFrame

from tallyspark.plans import grid, report

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas", "WindowInPandas", "MapInArrow")
WINDOW_NODE = re.compile(r"^[\s:|+-]*(\*\(\d+\)\s*)?Window \[")
ORDERING = re.compile(r" (ASC|DESC) NULLS (FIRST|LAST)")
REDUCED = re.compile(r"(HashAggregate|SortAggregate|ObjectHashAggregate|TakeOrderedAndProject|GlobalLimit"
                     r"|CollectLimit|Scan ExistingRDD|LocalTableScan)")
RAW = re.compile(r"FileScan")


def plan_lines(frame) -> list[str]:
    return frame._jdf.queryExecution().executedPlan().toString().splitlines()


def depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :|+-"))


def bracket_groups(text: str) -> list[str]:
    """The top-level ``[...]`` groups of a plan line, in order."""
    groups, level, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch == "[":
            if level == 0:
                start = i
            level += 1
        elif ch == "]":
            level -= 1
            if level == 0:
                groups.append(text[start:i + 1])
    return groups


def is_unpartitioned_window(line: str) -> bool:
    """A Window node prints its expressions, then its partition keys and its ordering,
    each only when present; an ordering always carries ASC/DESC NULLS FIRST/LAST."""
    if not WINDOW_NODE.match(line):
        return False
    groups = bracket_groups(line[line.index("Window ["):])[1:]
    return not groups or (len(groups) == 1 and ORDERING.search(groups[0]) is not None)


def unreduced_windows(lines: list[str]) -> list[str]:
    """Unpartitioned windows whose input reaches a file scan before any reduction."""
    bad = []
    for i, line in enumerate(lines):
        if not is_unpartitioned_window(line):
            continue
        d = depth(line)
        for below in lines[i + 1:]:
            if depth(below) <= d:
                break
            if REDUCED.search(below):
                break
            if RAW.search(below):
                bad.append(line.strip()[:160])
                break
    return bad


def test_checks_catch_what_they_look_for(spark, small_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = spark.read.parquet(f"{small_dir}/accident_grid.parquet")
    raw_rank = rows.withColumn("r", F.row_number().over(Window.orderBy("district")))
    assert unreduced_windows(plan_lines(raw_rank))
    per_state = rows.groupBy("state").count().withColumn("r", F.row_number().over(Window.orderBy("count")))
    assert unreduced_windows(plan_lines(per_state)) == []
    keyed = rows.withColumn("r", F.row_number().over(Window.partitionBy("state").orderBy("district")))
    assert unreduced_windows(plan_lines(keyed)) == []
    keyed_whole = rows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("state")))
    assert unreduced_windows(plan_lines(keyed_whole)) == []
    whole = rows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy()))
    assert unreduced_windows(plan_lines(whole))
    with_udf = rows.select(F.udf(lambda s: s, "string")(F.col("district")))
    assert any(n in "\n".join(plan_lines(with_udf)) for n in PYTHON_NODES)
