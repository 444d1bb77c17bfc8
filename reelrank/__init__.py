"""reelrank: movie-rating analytics and matrix-factorisation recommendations on Spark.

Every operator is a plain function from DataFrames to a DataFrame. Work stays
distributed: aggregates are partial, joins shuffle on their keys (AQE turns a
side into a broadcast only after measuring it), and Python runs on executors
only where Spark has no built-in expression for the job (zip archives and the
blocked all-user top-N kernel).

Layout:
    sources/    tables, CSV and zipped-CSV readers, a folder-backed table store
    functions/  column expressions shared by operators (rating validity, split
                hash, vector dot products, request-body checks)
    operators/  preparation, reports, data quality, training, scoring,
                recommendation, model registry and request handling
    streaming/  Structured Streaming jobs: landing ingest, running counts,
                watermarked daily counts and request scoring
    plans/      named jobs taking (spark, data_dir) that compose the above
"""

__version__ = "0.1.0"
