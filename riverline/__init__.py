"""riverline: river-gauge and weather-station analytics on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function keyed by the
station, so the same calculation runs over any number of gauges and weather
stations. Sub-packages:

* ``functions`` - column expressions (parsing, alert bands, compass points).
* ``sources``   - readers and writers for the landed tables.
* ``operators`` - per-station transformations, windows and aggregates.
* ``plans``     - whole jobs and named queries over a folder of tables.
* ``streaming`` - Structured Streaming forms of the ingest and dashboard jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
