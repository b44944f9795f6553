"""Properties the jobs promise beyond single results: linking keeps every
title once, deduplication is idempotent, label-free features ignore labels,
and results do not depend on how the inputs are partitioned."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import SOURCE_TABLES, data_dir
from marquee.operators import titles as T
from marquee.plans import catalogue as K, features as FT
from marquee.sources.tables import Tables

BASE = data_dir("odd")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def rounded(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()),
                  key=str)


def test_linking_keeps_every_title_once(spark):
    t = Tables(spark, BASE)
    linked = K.link_catalogue(spark, BASE)
    assert linked.count() == t.titles.select("tconst").distinct().count() + t.hidden_titles.count()
    assert linked.select("split", "index", "tconst").distinct().count() == linked.count()


def test_resolution_and_distinct_are_idempotent(spark):
    titles = Tables(spark, BASE).titles
    once = T.resolve_titles(titles)
    assert rows(T.resolve_titles(once)) == rows(once)
    assert rows(titles.distinct().distinct()) == rows(titles.distinct())


def test_label_free_features_ignore_labels(spark):
    folder = tempfile.mkdtemp(prefix="flipped-")
    for name in SOURCE_TABLES:
        table = pq.read_table(f"{BASE}/{name}.parquet")
        if name == "titles":
            flipped = pc.invert(table.column("label"))
            table = table.set_column(table.schema.get_field_index("label"), "label", flipped)
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    features = [c for c in FT.build_count_feature_table(Tables(spark, BASE)).columns if c != "label"]
    a = FT.count_feature_table(spark, BASE).select(*features)
    b = FT.count_feature_table(spark, folder).select(*features)
    assert rows(a) == rows(b)
    labels_a = FT.count_feature_table(spark, BASE).where("split = 'train'").agg(F.sum("label")).first()[0]
    labels_b = FT.count_feature_table(spark, folder).where("split = 'train'").agg(F.sum("label")).first()[0]
    assert labels_a != labels_b


def test_flagship_ignores_input_partitioning(spark):
    folder = tempfile.mkdtemp(prefix="reshuffled-")
    for name in SOURCE_TABLES:
        table = pq.read_table(f"{BASE}/{name}.parquet")
        order = pa.array(list(reversed(range(table.num_rows))))
        target = os.path.join(folder, f"{name}.parquet")
        os.makedirs(target)
        half = table.num_rows // 2
        pq.write_table(table.take(order).slice(0, half), os.path.join(target, "part-0.parquet"))
        pq.write_table(table.take(order).slice(half), os.path.join(target, "part-1.parquet"))
    # Means summed in another order may differ in the last bit; compare
    # doubles to 9 places.
    a = FT.feature_table(spark, BASE)
    b = FT.feature_table(spark, folder)
    assert rounded(a) == rounded(b)
