"""Queries are shuffled once per bundle of cells, with a bounded number of output rows per task."""

import numpy as np

from tests.support import collect_sorted_rows
from wardlens.operators import neighbours
from wardlens.session import ship_package, create_local_dataframe


def test_explode_by_bundle_emits_one_row_per_query_and_bundle(spark):
    ship_package(spark)
    routed_df = create_local_dataframe(
        spark, [(1, [3, 0, 2, 1]), (2, []), (3, [2])], "id INT, cells ARRAY<INT>"
    )
    exploded_df = neighbours._explode_by_bundle(
        routed_df, np.int32([0, 0, 0, 1])
    ).select("id", "bundle", "cells")
    assert collect_sorted_rows(exploded_df) == [
        (1, 0, [0, 2, 1]),
        (1, 1, [3]),
        (3, 0, [2]),
    ]


def test_partition_count_scales_with_replicated_rows(spark):
    repartitioned_df = neighbours._repartition_for_replication(
        spark.range(10), 50 * neighbours.SENT_ROWS
    )
    assert repartitioned_df.rdd.getNumPartitions() >= 50
