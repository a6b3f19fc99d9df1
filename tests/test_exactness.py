"""Exact neighbours with ties, fixed-width bond fields, soft sensors for units with few measured rows, and smaller laws."""

import numpy as np
from pyspark.sql import functions as F
from retort.operators.neighbors import knn_join
from retort.plans import adaptive, materials, plant, resin
from retort.sources.tables import ELEMENTS


def test_neighbours_with_many_ties_match_brute_force(spark):
    x = np.random.default_rng(3).integers(0, 2, (400, 10)).astype(float)
    cols = [f"c{i}" for i in range(10)]
    df = spark.createDataFrame([(i, *row) for i, row in enumerate(x.tolist())], ["id", *cols])
    found = {}
    for r in knn_join(df, df, "id", "id", cols, 5).collect():
        found.setdefault(r.query_id, {})[r.rank] = r.train_id
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    for i in range(400):
        want = [j for j in np.lexsort((np.arange(400), d[i])) if j != i][:5]
        assert [found[i][k] for k in range(1, 6)] == want


def test_every_test_reading_is_predicted(spark, sf001):
    frame, feats = plant.sensor_frame(plant.readings(spark, sf001), n_test=100)
    models = plant.fit_static_sensor(frame, feats).collect()
    assert min(r.n_train for r in models) < len(feats) and all(r.k is not None for r in models)
    split = plant.tail_split(spark, sf001).where("split = 'test'").count()
    predicted = plant.soft_sensor(spark, sf001)
    assert predicted.count() == split and predicted.where("predicted is null").count() == 0


def test_quadratic_terms(spark, sf0001):
    row = spark.createDataFrame([(2.0, 3.0)], "a double, b double").select(*[c.alias(n) for n, c in resin.quadratic_terms(["a", "b"]).items()]).first()
    assert row.asDict() == {"a": 2.0, "b": 3.0, "a^2": 4.0, "b^2": 9.0, "a*b": 6.0}
    terms = resin.resin_quadratic_terms(spark, sf0001)
    assert terms.count() == resin.load(spark, sf0001).count() and {len(r.terms) for r in terms.collect()} == {20}


def material_rows(spark, amounts):
    """Materials 0.. with the given (H, He, critical_temp) and no other element; made up for the test."""
    none = [F.lit(0.0).alias(e) for e in ELEMENTS[2:]]
    rows = spark.createDataFrame([(i, *a) for i, a in enumerate(amounts)], "material_id long, H double, He double, critical_temp double")
    return rows.select("*", *none)


def test_a_missing_amount_costs_its_row_not_the_column(spark):
    amounts = [(float(i), float(i % 3), 2.0 * i) for i in range(8)] + [(None, 50.0, 1.0), (float("nan"), 1.0, None), (3.0, 9.0, None)]
    rows, train, cols, screened = materials.model_rows(material_rows(spark, amounts))
    assert cols == screened == ["H", "He"]
    assert sorted(r.material_id for r in train.collect()) == list(range(8))
    assert sorted(r.material_id for r in rows.collect()) == [*range(8), 10]


def test_a_column_constant_over_the_complete_rows_takes_no_part(spark):
    amounts = [(float(i), 1.0, 2.0 * i) for i in range(5)] + [(None, 7.0, 3.0)]
    data = materials.model_rows(material_rows(spark, amounts))
    assert data.screened == ["H", "He"] and data.cols == ["H"]


def test_adaptive_sensor_frame_keeps_every_reading(spark, sf0001):
    readings = plant.readings(spark, sf0001)
    frame, feats = adaptive.adaptive_frame(readings, n_test=100)
    assert frame.count() == readings.count()
    assert frame.where("pos < 30").where(F.col(feats[-1]).isNotNull()).count() == 0
