"""contrail: flight-traffic analytics on Spark.

Landed aircraft position records, flight detail documents and a few small
dimensions become enriched flight observations, kept as a partitioned history.
Monthly questions (busiest airline, leading regional airline per continent,
longest flight, mean distance per continent, most-flown manufacturer) and a
set of quality, traffic, network and forecasting jobs run over that history,
in batch or incrementally with Structured Streaming.
"""

__all__ = ["session", "schemas"]
