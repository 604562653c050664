"""flowlens: network-flow analytics on Spark.

Ingests labelled and live network-flow records, cleans and deduplicates them,
derives traffic features, enforces data-quality rules, publishes a partitioned
Parquet lake and warehouse tables, answers attack-summary queries, monitors the
live feed with Structured Streaming, and trains, evaluates and applies a
logistic-regression intrusion detector with MLlib.

Every data step is a Spark DataFrame, Spark SQL or MLlib operation; only counts,
statistics and model coefficients ever reach the Spark driver.
"""

__version__ = "0.1.0"
