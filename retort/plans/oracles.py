"""Reference SQL (DuckDB dialect) stating what some jobs return, over views named
after the tables. The test suite runs each statement in DuckDB on the same Parquet
files and compares it with the Spark job."""

LABEL_HIGH_TC_SQL = """
SELECT material_id, critical_temp,
       CASE WHEN critical_temp >= 90 THEN 'positive' ELSE 'negative' END AS label
FROM material_samples WHERE critical_temp IS NOT NULL
"""

SPLIT_MATERIALS_SQL = """
WITH lab AS (SELECT material_id FROM material_samples WHERE critical_temp IS NOT NULL),
n AS (SELECT round_even(count(*) * 0.2, 0)::BIGINT AS t FROM lab),
r AS (SELECT material_id, row_number() OVER (ORDER BY md5('42:' || material_id::VARCHAR), material_id) - 1 AS rk FROM lab)
SELECT material_id, CASE WHEN rk < (SELECT t FROM n) THEN 'test' ELSE 'train' END AS split FROM r
"""

CRITICAL_TEMP_HISTOGRAM_SQL = """
WITH v AS (SELECT critical_temp AS v FROM material_samples WHERE critical_temp IS NOT NULL AND NOT isnan(critical_temp)),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
b AS (SELECT least(greatest(floor((v - lo) / ((hi - lo) / 20))::INT + 1, 1), 20) AS bin FROM v, r),
g AS (SELECT range::INT AS bin FROM range(1, 21))
SELECT g.bin, lo + (hi - lo) / 20 * (g.bin - 1) AS lower,
       CASE WHEN g.bin = 20 THEN hi ELSE lo + (hi - lo) / 20 * g.bin END AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS count
FROM g, r
"""

DESCRIBE_RESIN_SQL = """
WITH l AS (
  UNPIVOT resin_trials ON raw_material_1, raw_material_2, raw_material_3, temperature, time, property_a, property_b
  INTO NAME "column" VALUE v)
SELECT "column", count(v) AS n, min(v) AS minimum, median(v) AS median, max(v) AS maximum, avg(v) AS mean,
       var_samp(v) AS variance, stddev_samp(v) AS std
FROM l GROUP BY "column"
"""

RESIN_COVARIANCE_SQL = """
WITH c(name) AS (VALUES ('raw_material_1'), ('raw_material_2'), ('raw_material_3'), ('temperature'), ('time')),
l AS (UNPIVOT (SELECT trial_id, raw_material_1, raw_material_2, raw_material_3, temperature, time FROM resin_trials)
      ON raw_material_1, raw_material_2, raw_material_3, temperature, time INTO NAME col VALUE v)
SELECT a.col AS col_a, b.col AS col_b, covar_samp(a.v, b.v) AS covariance
FROM l a JOIN l b ON a.trial_id = b.trial_id GROUP BY a.col, b.col
"""

RESIN_PARETO_FRONT_SQL = """
WITH m AS (SELECT trial_id, property_a, property_b FROM resin_trials WHERE property_a IS NOT NULL AND property_b IS NOT NULL)
SELECT * FROM m x WHERE NOT EXISTS (
  SELECT 1 FROM m y WHERE y.property_a > x.property_a AND y.property_b > x.property_b)
"""

RESIN_PAIRWISE_DISTANCE_SQL = """
WITH s AS (SELECT avg(raw_material_1) m1, stddev_samp(raw_material_1) s1, avg(raw_material_2) m2, stddev_samp(raw_material_2) s2,
                  avg(raw_material_3) m3, stddev_samp(raw_material_3) s3, avg(temperature) m4, stddev_samp(temperature) s4,
                  avg(time) m5, stddev_samp(time) s5 FROM resin_trials),
z AS (SELECT trial_id, (raw_material_1 - m1) / s1 z1, (raw_material_2 - m2) / s2 z2, (raw_material_3 - m3) / s3 z3,
             (temperature - m4) / s4 z4, (time - m5) / s5 z5 FROM resin_trials, s)
SELECT a.trial_id AS left_id, b.trial_id AS right_id,
       sqrt((a.z1 - b.z1) ^ 2 + (a.z2 - b.z2) ^ 2 + (a.z3 - b.z3) ^ 2 + (a.z4 - b.z4) ^ 2 + (a.z5 - b.z5) ^ 2) AS distance
FROM z a, z b
"""

RESIN_KNN_JOIN_SQL = """
WITH t AS (SELECT * FROM resin_trials WHERE property_a IS NOT NULL),
s AS (SELECT avg(raw_material_1) m1, stddev_samp(raw_material_1) s1, avg(raw_material_2) m2, stddev_samp(raw_material_2) s2,
             avg(raw_material_3) m3, stddev_samp(raw_material_3) s3, avg(temperature) m4, stddev_samp(temperature) s4,
             avg(time) m5, stddev_samp(time) s5 FROM t),
z AS (SELECT trial_id, property_a, (raw_material_1 - m1) / s1 z1, (raw_material_2 - m2) / s2 z2, (raw_material_3 - m3) / s3 z3,
             (temperature - m4) / s4 z4, (time - m5) / s5 z5 FROM resin_trials, s),
d AS (SELECT q.trial_id AS query_id, c.trial_id AS train_id,
             sqrt((q.z1 - c.z1) ^ 2 + (q.z2 - c.z2) ^ 2 + (q.z3 - c.z3) ^ 2 + (q.z4 - c.z4) ^ 2 + (q.z5 - c.z5) ^ 2) AS distance
      FROM z q JOIN z c ON c.property_a IS NOT NULL AND c.trial_id <> q.trial_id),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, train_id) AS rank FROM d)
SELECT query_id, rank::INT AS rank, train_id, distance FROM r WHERE rank <= 5
"""

KERNEL_GAMMA_SQL = """
WITH s AS (SELECT avg(raw_material_1) m1, stddev_samp(raw_material_1) s1, avg(raw_material_2) m2, stddev_samp(raw_material_2) s2,
                  avg(raw_material_3) m3, stddev_samp(raw_material_3) s3, avg(temperature) m4, stddev_samp(temperature) s4,
                  avg(time) m5, stddev_samp(time) s5 FROM resin_trials),
z AS (SELECT trial_id, (raw_material_1 - m1) / s1 z1, (raw_material_2 - m2) / s2 z2, (raw_material_3 - m3) / s3 z3,
             (temperature - m4) / s4 z4, (time - m5) / s5 z5 FROM resin_trials, s),
d AS (SELECT (a.z1 - b.z1) ^ 2 + (a.z2 - b.z2) ^ 2 + (a.z3 - b.z3) ^ 2 + (a.z4 - b.z4) ^ 2 + (a.z5 - b.z5) ^ 2 AS d2 FROM z a, z b),
g AS (SELECT 2.0 ^ j AS gamma, j FROM range(-20, 11) t(j)),
v AS (SELECT gamma, j, var_pop(exp(-gamma * d2)) AS variance FROM g, d GROUP BY gamma, j)
SELECT gamma, variance, j = (SELECT j FROM v ORDER BY variance DESC, j LIMIT 1) AS chosen FROM v
"""

TAIL_SPLIT_SQL = """
WITH r AS (SELECT reading_id, arg_min(unit_id, received_at) AS unit_id, arg_min(tick, received_at) AS tick FROM plant_readings GROUP BY reading_id),
o AS (SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY tick DESC) AS back FROM r)
SELECT reading_id, unit_id, tick, CASE WHEN back <= 1000 THEN 'test' ELSE 'train' END AS split FROM o
"""

MEASURED_ROWS_SQL = """
WITH r AS (SELECT reading_id, arg_min(unit_id, received_at) AS unit_id, arg_min(tick, received_at) AS tick, arg_min(y, received_at) AS y
           FROM plant_readings GROUP BY reading_id),
l AS (SELECT *, lag(y) OVER (PARTITION BY unit_id ORDER BY tick) AS prev FROM r)
SELECT reading_id, unit_id, tick, y FROM l WHERE y IS NOT NULL AND (prev IS NULL OR prev <> y)
"""

LABEL_AVAILABILITY_SQL = """
WITH r AS (SELECT reading_id, arg_min(unit_id, received_at) AS unit_id, arg_min(tick, received_at) AS tick, arg_min(y, received_at) AS y
           FROM plant_readings GROUP BY reading_id),
p AS (SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY tick) - 1 AS pos,
             lag(y) OVER (PARTITION BY unit_id ORDER BY tick) AS prev FROM r),
m AS (SELECT *, (y IS NOT NULL AND (prev IS NULL OR prev <> y))::INT AS meas FROM p),
c AS (SELECT *, sum(meas) OVER (PARTITION BY unit_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM m)
SELECT a.reading_id, a.unit_id, a.tick, coalesce(b.cum, 0)::BIGINT AS version
FROM c a LEFT JOIN c b ON a.unit_id = b.unit_id AND b.pos = a.pos - 6
"""

ACTIVITY_CLASS_COUNTS_SQL = """
WITH l AS (SELECT CASE WHEN pic50_class IS NOT NULL THEN pic50_class
                       WHEN pic50 >= 8 THEN 'positive' WHEN pic50 < 8 THEN 'negative' END AS label FROM compounds)
SELECT label, count(*) AS n, count(*) / (SELECT count(*) FROM l WHERE label IS NOT NULL) AS share
FROM l WHERE label IS NOT NULL GROUP BY label
"""

ASSIGN_FOLDS_SQL = """
WITH lab AS (SELECT material_id FROM material_samples WHERE critical_temp IS NOT NULL),
r AS (SELECT material_id, row_number() OVER (ORDER BY material_id) - 1 AS rk, count(*) OVER () AS n FROM lab)
SELECT material_id AS id, floor(rk * 5 / n)::INT AS fold FROM r
"""
