"""segmentflow: customer-data jobs on Apache Spark.

Load landing CSV data into keyed tables with type inference, schema evolution
and upserts; validate data against SQL, column and Python rules; replicate a
database table from its change feed; build features and segment users with
k-means; push segments to CRM contacts; and roll job events and metrics up
into alarms, in batch or as Structured Streaming queries.

Everything is a DataFrame-in, DataFrame-out function.  ``segmentflow.plans``
holds ready-made jobs that read the project tables from a folder.
"""

__version__ = "0.1.0"
