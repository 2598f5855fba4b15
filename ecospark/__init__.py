"""ecospark: vegetation and climate analytics for protected areas on Spark.

Every operator takes and returns DataFrames. Sub-packages:

* ``sources``   - table schemas, scans of raw exports and writers
* ``functions`` - column expressions (dates, indices, geodesy, geometry)
* ``operators`` - reusable DataFrame transformations (time series, ensembles,
  statistics, rasters, vectors, spatial joins, sampling)
* ``plans``     - the named jobs that read the input tables and compose operators
* ``streaming`` - incremental ingest of newly arriving export shards
"""

from ecospark.session import build_session, checkpoint_folder

__all__ = ["build_session", "checkpoint_folder"]
