"""Fraud scoring and alert analytics on Spark.

A message source or sink is a Parquet directory or kafka://host:port/topic. Streams trigger every
--interval; with '--interval once' they process the available data and stop.
"""

from ledgersift.commands import alerts, data, explanations, models, queries, streams

MODULES = (data, models, streams, alerts, explanations, queries)
