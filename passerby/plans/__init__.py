"""Ready-to-run jobs over a directory of input tables.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write tables also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. A plan can be rerun
with the same output directory: streams resume, and other tables get a new version.
"""
