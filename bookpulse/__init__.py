"""Review analytics on Spark.

Joins book reviews to a catalogue, cleans text and author names, folds
free-form categories into anchor genres by vector similarity, scores reviews
for sentiment and for plot, style and pacing, and builds satisfaction marts
per author and genre together with an interview pool.

Layout:

* ``sources``   - declared schemas, table readers and writers, feed ingestion.
* ``functions`` - Column-level building blocks (text, lists, names, vectors).
* ``operators`` - DataFrame -> DataFrame steps of the analysis.
* ``plans``     - composed pipelines and the jobs that run them on a data folder.
* ``streaming`` - Structured Streaming versions of ingestion and marts.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
