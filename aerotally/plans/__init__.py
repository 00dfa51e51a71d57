"""Batch jobs and reports, organized by subject.

Each module contains transformations (DataFrames in and out), jobs that read and write given
paths, and report functions that take ``(spark, data_dir)`` and run them on a dataset directory.
"""
