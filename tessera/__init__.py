"""tessera: map-feature tables on Apache Spark.

Reads raw map features (places, buildings, water, administrative areas) from
Parquet, keeps the features whose box overlaps a region, types their WKB
geometry, flattens the box and publishes spatially clustered, documented
tables with a per-file envelope manifest.  On top of the published tables it
offers spatial predicates, spatial joins, data-quality audits, change-feed
processing, streaming counts and a few learned models -- all as Spark jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
