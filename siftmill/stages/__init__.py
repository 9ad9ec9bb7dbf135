"""``pyspark.ml.Pipeline`` stages for the library's cleaning, preprocessing, filtering and classification.

They can be combined with Spark's built-in stages and tuners, and a fitted pipeline is saved and loaded as a single
``PipelineModel``. Parameter names follow Spark ML conventions.
"""
