"""Physical plan properties of the main jobs: no Python evaluation in the
flagship, no single-task windows, pruned scans and pushed filters."""

from __future__ import annotations

import re

from conftest import data_dir
from marquee.plans import credits as C, features as FT, profiling as P

BASE = data_dir("sf0.01")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_python_and_no_unpartitioned_window(spark):
    text = plan_text(FT.feature_table(spark, BASE))
    assert "EvalPython" not in text and "ArrowEvalPython" not in text
    assert "SinglePartition" not in text
    assert not re.search(r"\bWindow \[", text)


def test_credit_scan_prunes_columns_and_pushes_token_filter(spark):
    text = plan_text(C.credit_counts(spark, BASE))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "directing" in line]
    assert scans
    for line in scans:
        assert "ReadSchema: struct<movie:string,director:string>" in line
        assert "Not(EqualTo(director,\\N))" in line


def test_scoring_order_avoids_window_over_split(spark):
    text = plan_text(P.restore_scoring_order(spark, BASE))
    for line in text.splitlines():
        if "Window" in line and "split" in line:
            assert "__pid" in line
