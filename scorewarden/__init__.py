"""Build, validate and monitor credit-default models on Apache Spark.

``plans`` and ``streaming`` contain the jobs, each a function taking ``(spark, data_dir)``. Jobs are
composed from ``sources`` (readers and writers), ``operators`` (DataFrame transformations), ``models``
(fitting and scoring) and ``functions`` (column expressions).
"""

__version__ = "0.1.0"
