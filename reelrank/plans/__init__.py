"""Named jobs: each takes ``(spark, data_dir)`` and returns a lazy DataFrame.

preparation  raw-rating counts, cold-start filter, split, reports, sketches
serving      pair scoring, error metrics, recommendations, dashboard list
registry     run history, version catalogue, alias status, promote, publish
quality      quarantine, de-duplication, latest-rating merge
requests     request parsing, quarantine list, coverage, batch answers
training     ALS fit, grid search, register, flagship user-1 list
ingest       zipped-CSV landing, silver tables, stored-table round trip
end_to_end   the whole job, raw ratings to dashboards
"""
