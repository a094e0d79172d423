"""trailwatch: access-log anomaly detection and explanation on Apache Spark.

Every operator takes DataFrames and returns a lazy DataFrame.  Fitted models
are ``pyspark.ml`` estimators and models.  See the README for the job list.
"""

__version__ = "0.1.0"
