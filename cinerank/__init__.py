"""cinerank: favourite-movie and rating analytics as Spark DataFrame jobs.

Subpackages:

* ``sources``   typed table readers, landed CSV text, TSV stage files
* ``functions`` column expressions (eligibility, titles, line parsing)
* ``operators`` DataFrame-to-DataFrame building blocks
* ``plans``     jobs of (spark, tables_dir) that read tables and save stages
* ``streaming`` Structured Streaming versions of the incremental jobs
"""
