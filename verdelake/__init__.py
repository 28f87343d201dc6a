"""verdelake: a Spark-native analytics engine for on-demand garden and plant services.

It cleans raw CSV-style extracts of service requests, customers, suppliers and
operators, checks their keys, loads a Parquet star schema with a quarantine of
rejected rows, and computes the dashboard figures (request volume, revenue, mean
service time, returning-customer rate, trends, breakdowns and top suppliers)
for any slice by zone, month and service category. Reproducible keyed sampling
operators and Structured Streaming loads complete the set.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own expressions, so Catalyst can push filters and prune columns and the work is
partitioned by Spark.
"""

__version__ = "0.1.0"
