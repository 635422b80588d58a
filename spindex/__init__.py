"""spindex: a Spark-native content index and search library.

The library turns CMS content tables into a keyed full-text index, keeps that
index in step with its source (batch maintenance and a streamed change log),
and answers ranked, filtered and faceted searches over it as DataFrame jobs,
for a whole table of logged requests at once.

Sub-packages:

* ``sources``   - explicit-schema readers, field registry, word lists, index snapshots
* ``functions`` - Column expressions (text analysis, paths, dates, sites)
* ``operators`` - DataFrame -> DataFrame building blocks (postings, ranking, filters, ...)
* ``plans``     - named end-to-end jobs taking ``(spark, base_dir)``
* ``streaming`` - Structured Streaming application of the change log
"""

__version__ = "0.1.0"
