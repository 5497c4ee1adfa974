"""shipwake: vessel-tracking (AIS) analytics on Apache Spark.

The library turns a feed of raw AIS JSON messages into a vessel registry, a
size-capped position history and a live map, and answers lookups, area
filters, trajectories, density maps and forecasts on top of them.  Every
operator is a ``DataFrame -> DataFrame`` function that runs the same on a
batch table and on a Structured Streaming source.
"""

__version__ = "0.1.0"
