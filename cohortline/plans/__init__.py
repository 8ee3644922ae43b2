"""Jobs: each reads the tables under a folder, runs operators and writes results.

A job function takes ``(spark, base_dir)`` (plus an optional
:class:`~cohortline.config.RunConfig`) and returns a DataFrame. Tables it must
store go under the shared folder named by ``spark.checkpoint.dir``.
"""
