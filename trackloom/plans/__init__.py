"""Batch jobs and reports. Entry points take ``(spark, data_dir)`` and run on a directory of tables."""
