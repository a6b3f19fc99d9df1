"""Neighbour searches over materials with every element column."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from retort.operators.neighbors import knn_join
from retort.plans import material_domain
from retort.plans.materials import ID, TARGET
from retort.sources.tables import ELEMENTS


def _materials(spark, n=60):
    rng = np.random.default_rng(3)
    table = pd.DataFrame(rng.random((n, len(ELEMENTS))), columns=ELEMENTS)
    table.insert(0, ID, np.arange(n))
    table[TARGET] = np.where(np.arange(n) % 4 == 0, np.nan, rng.uniform(10, 150, n))
    return table, spark.createDataFrame(table).withColumn(TARGET, F.when(~F.isnan(TARGET), F.col(TARGET)))


def test_domain_of_materials_with_all_elements(spark, tmp_path):
    table, rows = _materials(spark)
    rows.write.parquet(str(tmp_path / "material_samples.parquet"))
    found = material_domain.material_knn_domain(spark, str(tmp_path)).toPandas().set_index(ID)

    train = table[TARGET].notna().to_numpy()
    x = table[ELEMENTS].to_numpy()
    z = (x - x[train].mean(axis=0)) / x[train].std(axis=0, ddof=1)
    distance = np.sqrt(((z[:, None] - z[None, train]) ** 2).sum(axis=2))
    distance[np.flatnonzero(train), np.arange(train.sum())] = np.inf
    mean = np.sort(distance, axis=1)[:, :5].mean(axis=1)
    threshold = np.sort(mean[train])[round(0.8 * train.sum()) - 1]
    np.testing.assert_allclose(found["mean_distance"].loc[table[ID]], mean)
    np.testing.assert_allclose(found["threshold"], threshold)


def test_standardized_rows_are_read_not_computed_again(spark):
    _, rows = _materials(spark)
    z = material_domain.standardized(rows, rows.where(F.col(TARGET).isNotNull()), ELEMENTS)
    assert len(z.inputFiles()) > 0


def test_masked_neighbours_are_the_same_in_cells(spark):
    _, rows = _materials(spark)
    masks = [[0, 3, 5], [1, 2, 7, 8]]
    search = lambda **how: knn_join(rows, rows, ID, ID, ELEMENTS[:9], 4, masks=masks, **how).toPandas().sort_values(["model_id", "query_id", "rank"], ignore_index=True)
    pd.testing.assert_frame_equal(search(block_rows=10), search())


def test_masked_searches_leave_out_far_rows(spark, monkeypatch):
    compared = []
    from retort.operators import neighbors

    search_cells = neighbors._search_cells
    monkeypatch.setattr(neighbors, "_search_cells", lambda *a: compared.append(1) or search_cells(*a))
    _, rows = _materials(spark)
    knn_join(rows, rows, ID, ID, ELEMENTS[:4], 3, masks=[[0, 1], [2, 3]], block_rows=20)
    assert len(compared) == 2
