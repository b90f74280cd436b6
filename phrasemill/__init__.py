"""Keyword analytics over event listings, expressed as Spark DataFrame jobs.

The package turns crawled API response pages into a clean listing table,
extracts key phrases from listing text with the RAKE measure, and builds the
ranked indexes a dashboard reads: the leading topic words of each city and the
leading cities of each topic word.

Subpackages:

* ``functions`` - column-level text cleaning and normalisation.
* ``sources``   - table readers, the page schema, CSV sink and scans, the
  stop-word file and the work folder under the session's checkpoint dir.
* ``operators`` - DataFrame-to-DataFrame building blocks: RAKE, word
  occurrences, counting and ranking, ingest, serving tables, sketches.
* ``plans``     - end-to-end jobs with the signature ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the ingest, the weighted
  index and the lookup service.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
