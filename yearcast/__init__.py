"""yearcast: release-year regression on Spark DataFrames.

The package prepares labelled song data (from delivered text lines or typed
records), expands features, fits full-batch linear models, tunes them over
parameter grids and reports prediction error.  Everything that grows with the
number of rows runs as Spark DataFrame operations; only fixed-size summaries
(second moments, model weights, scores) reach the Spark driver.

Layout:

* ``functions``  column expressions (parsing, vectors, split hashing)
* ``sources``    declared schemas, table readers, text files
* ``operators``  reusable DataFrame operators (curation, moments, fits, scoring)
* ``plans``      named jobs that read the tables and return result DataFrames
* ``streaming``  Structured Streaming versions of the ingest and scoring jobs
"""

__version__ = "0.1.0"
