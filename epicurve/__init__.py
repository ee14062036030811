"""epicurve: regional daily time series on Spark.

The library turns a raw feed of cumulative case reports per county into
clean, keyed daily series; joins them to census population and hospital
beds; and computes per-capita rates, rolling statistics, week-over-week
change and free-bed estimates.  Everything is a lazy Spark DataFrame:

* ``epicurve.functions``  -- Column-level helpers (keys, dates, rates).
* ``epicurve.operators``  -- DataFrame -> DataFrame operators on keyed series.
* ``epicurve.sources``    -- readers for tables, CSV, GeoJSON, HTML pages, XLSX.
* ``epicurve.sinks``      -- writers for tables and JSON records.
* ``epicurve.plans``      -- the end-to-end jobs built from the operators.
* ``epicurve.streaming``  -- Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
