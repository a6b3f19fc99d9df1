"""retort: chemometrics, materials and process analytics on Spark DataFrames.

Every public job takes a SparkSession (or DataFrames) and returns a lazy
DataFrame. Work that grows with the data runs as Spark scans, joins,
aggregates, windows and Arrow-batched Python stages; only quantities whose
size is fixed by the feature count (moment matrices, coefficients,
eigenvectors) ever reach the driver.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
