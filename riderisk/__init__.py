"""Bike-share trip and road-collision risk analytics on Apache Spark.

Subpackages:

* ``sources`` - readers for the raw line tables, archives and listings, and
  the JVM-side CSV record parser;
* ``functions`` - column expressions (time parsing, categories, geometry,
  statistics);
* ``operators`` - reusable DataFrame operators (grid point-in-box join,
  seeded sampling, exact quantiles, kernel density, hexagonal binning);
* ``plans`` - the analyses and jobs, each a function from DataFrames to a
  DataFrame plus a ``run_*`` job that reads a data folder;
* ``streaming`` - incremental ingest of arriving trip files.
"""

__version__ = "0.1.0"
