"""Batch jobs.

Each job takes a SparkSession and the input directory, and returns its result as a DataFrame. Jobs that
persist output also accept an ``out_dir``, which defaults to a new directory in shared scratch space.
"""
