"""rillet: batch and streaming analytics over keyed sensor readings and text lines on Apache Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
DataFrame API, so the same code runs on a laptop and on a large cluster.  The
packages are:

- ``rillet.sources``   readers for landed topics, files, Kafka and prior sink tables
- ``rillet.functions`` column expressions: message decoding, tokenizing, time helpers
- ``rillet.operators`` transforms, running aggregates, windows, lateness, detectors, sketches
- ``rillet.sinks``     append, keyed-upsert, JDBC, Kafka, hash and search-index writers
- ``rillet.streaming`` Structured Streaming jobs (exactly-once ingest, upserts, stateful counts)
- ``rillet.plans``     ready-made jobs that read the landed tables and return a result
"""

from rillet.session import build_session, shared_dir, new_run_dir

__all__ = ["build_session", "shared_dir", "new_run_dir"]
