"""marquee: Spark-native analytics for catalogs of rated films and their comment texts.

The package is a set of lazy ``DataFrame -> DataFrame`` building blocks:

* ``marquee.sources``   -- reading tables, CSV exports and plain text lines.
* ``marquee.functions`` -- column expressions (lenient number parsing, exact rounded means,
  decade buckets, word splitting).
* ``marquee.operators`` -- profiling, cleaning, grouping, ranking, word counting and upserts.
* ``marquee.plans``     -- the catalog and comment jobs built from those operators.
* ``marquee.streaming`` -- the comment jobs over a stream, with restartable state.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
