"""Subscription, revenue and churn analytics on Apache Spark.

``functions``  column-level SQL expression helpers
``sources``    readers and writers
``operators``  DataFrame transformations: cleaning, audits and analyses
``model``      the churn classifier
``streaming``  tables updated incrementally from streams
``plans``      end-to-end jobs, each taking a SparkSession and an input directory
"""

__version__ = "0.1.0"
