"""marketflow: stock-market bars and ticks as Spark DataFrame jobs.

Two pipelines feed one bar table and one tick index:

* daily: ticker list -> daily quote responses -> bar topic -> CSV landing
  files -> keyed bar table -> reports;
* intraday: ticker list -> intraday quote responses -> tick topic ->
  Structured Streaming -> JSON tick documents.

Subpackages:

* ``functions``  column expressions (percent change, number and time parsing).
* ``operators``  ``DataFrame -> DataFrame`` transforms: reports, message
  codecs, response parsing, keyed merges, forecasting.
* ``sources``    reading and writing tables, topics, landing files, documents.
* ``streaming``  the streaming jobs.
* ``plans``      whole jobs taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
