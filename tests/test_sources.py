"""File sources and sinks: exact round trips in fresh scratch folders."""

from __future__ import annotations

import json
import os
import tempfile
from pyspark.sql import types as T


def scratch() -> str:
    return tempfile.mkdtemp(prefix="marquee-io-")


def test_input_fingerprint_follows_file_changes(spark):
    from marquee.session import input_fingerprint, job_dir

    folder = scratch()
    path = os.path.join(folder, "titles.parquet")
    spark.range(5).write.parquet(path)
    first = input_fingerprint(spark, folder)
    assert input_fingerprint(spark, folder) == first
    spark.range(6).write.mode("overwrite").parquet(path)
    second = input_fingerprint(spark, folder)
    assert second != first
    assert job_dir(spark, folder, "x").endswith(f"/{second}/x")


def test_models_outlive_new_hidden_titles(spark, tmp_path):
    from marquee.plans.models import LEARNED_FROM
    from marquee.session import job_dir

    for name in ("titles", "hidden_titles"):
        (tmp_path / f"{name}.parquet").write_text("made up")
    folder = lambda: job_dir(spark, str(tmp_path), "search", LEARNED_FROM)
    first = folder()
    (tmp_path / "hidden_titles.parquet").write_text("more, made up")
    assert folder() == first
    (tmp_path / "titles.parquet").write_text("more, made up")
    assert folder() != first
