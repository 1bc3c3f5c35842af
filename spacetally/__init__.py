"""Booking and occupancy analytics for spaces rented by time, built on Spark DataFrames.

Sub-packages:

* ``functions`` -- column expressions: ISO-8601 parsing, zone-aware wall clocks,
  calendar keys, money, fingerprints and display formats.
* ``sources`` -- readers for landed tables: booking exports, API pages, sensor files,
  calendar events.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (status split, day
  segments, interval merging, earnings, driver statistics, observation joins, sync).
* ``plans`` -- named jobs of ``(spark, root)`` that read the landed tables under
  ``root`` and run one analysis end to end.
* ``streaming`` -- Structured Streaming jobs that keep results current as data lands.
"""

__version__ = "0.1.0"
