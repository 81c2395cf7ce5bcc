"""tabflow: passenger, recipe and point-set data preparation and classification on Spark.

The package is organised by what a job needs:

* ``sources``   -- readers and writers (parquet tables, CSV, JSON arrays, variable-width text).
* ``functions`` -- column expressions (category codes, baseline rules, string hashing,
                   record quoting and splitting, vector distance, CSV line parsing).
* ``operators`` -- DataFrame-to-DataFrame building blocks (imputation, profiles, splits,
                   metrics, ranking, nearest neighbours, random forests).
* ``plans``     -- the end-to-end jobs, each a function of ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming versions of the ingest and scoring jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
