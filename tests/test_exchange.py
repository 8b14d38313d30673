"""The grid as CSV: import, export and the conversion that lets every grid job read one."""

from __future__ import annotations

import json
import shutil

from tallyspark.plans import report
from tallyspark.sources.grid import convert_grid_csv, read_grid_csv

# Invented rows with quoted commas, quotes and line breaks.
CSV = '''2004,State,District,note,2003
5,"North, upper","Old ""Mill""",ok,"1,234"
7, Vale ,"Two
Lines","a
b",3
7, Vale ,"Two
Lines","a
b",3
,,Émery,,2.5
'''


def test_dashboard_runs_on_a_converted_csv(spark, small_dir, scratch_dir):
    names = [str(y) for y in range(2003, 2016)]
    lines = [",".join(["State", "District", *names])]
    lines += [",".join([f"S{i % 9}", f'"D\n{i}"', *(str(10 * i + j) for j in range(13))]) for i in range(40)]
    with open(f"{scratch_dir}/grid.csv", "w", encoding="utf-8") as file:
        file.write("\n".join(lines))
    assert read_grid_csv(spark, f"{scratch_dir}/grid.csv").count() == 40
    convert_grid_csv(spark, f"{scratch_dir}/grid.csv", f"{scratch_dir}/accident_grid.parquet")
    shutil.copy(f"{small_dir}/state_regions.parquet", scratch_dir)
    kpis = json.loads(report.dashboard_report(spark, scratch_dir).first().report)["kpis"]
    assert (kpis["total"], kpis["districts"]) == (sum(10 * i + j for i in range(40) for j in range(13)), 40)
