"""Workflow-engine event histories turned into machine-learning tables with Spark.

Read process, activity and variable events (broker messages, flat history
exports or an ingested Parquet log), discover variables and their types,
and build one typed row per process instance or per activity instance.
See ``eventwide.plans.jobs`` for the end-to-end jobs and
``eventwide.plans.tables`` for the same jobs over a folder of tables.
"""

__version__ = "0.1.0"
