"""wortwerk: corpus and lexicon analytics as Spark DataFrame jobs.

The package is split by role:

* ``sources``   - declared-schema readers for the raw tables and parsers for the
                  JSON, XML and word2vec payloads, plus the delimited and JSON sinks.
* ``functions`` - Column-level helpers (text normalisation, date buckets,
                  wildcard patterns, statistics, vector arithmetic).
* ``operators`` - DataFrame -> DataFrame transformations (n-gram index, series,
                  slice tables, lexicon search, derivation, concordance, vectors).
* ``plans``     - named jobs that read the input tables from a folder and chain
                  operators into one lazy plan.
* ``streaming`` - Structured Streaming jobs that keep counts current as rows arrive.
"""

__version__ = "0.1.0"
