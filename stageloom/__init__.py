"""A metadata-driven staging layer for Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers and
writers, ``plans`` the batch jobs that wire them together, and ``streaming`` the streaming jobs.
"""

__version__ = "0.2.0"
