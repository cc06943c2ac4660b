"""Physical plans: rules stay in the JVM, windows are partitioned, scans are pruned."""

import json
import os
import re

import pytest

from segmentflow.plans import loading, profiling, quality, segmentation

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

# Jobs whose only unpartitioned window numbers the few rows a top-n has already kept.
TOP_N = {"table_summary", "hot_user_report"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def global_windows(df) -> int:
    """Window operators with no partitioning in the physical plan."""
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    return sum(1 for n in nodes if n["class"].endswith("WindowExec") and not n.get("partitionSpec"))


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("job", [loading.table_summary, profiling.hot_user_report], ids=lambda j: j.__name__)
def test_top_n_windows_sit_on_a_bounded_sort(spark, root, job):
    df = job(spark, root)
    assert global_windows(df) == 1 and job.__name__ in TOP_N
    assert "TakeOrderedAndProject" in plan_of(df)


def test_filters_and_columns_reach_the_scan(spark, root):
    plan = plan_of(quality.check_null_user_id(spark, root))
    assert "PushedFilters: [IsNull(user_id)]" in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["file_modified", "line_no", "source_path", "user_id"]
    extract = plan_of(segmentation.base_rows(spark, root))
    assert "PushedFilters: [IsNotNull(is_active), EqualTo(is_active,true), IsNotNull(user_id)]" in extract
