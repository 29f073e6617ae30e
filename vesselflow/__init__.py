"""vesselflow: batch and streaming processing of vessel position (AIS) reports on Spark.

Main entry points:

* plans.batch_cleaning.run_batch_cleaning_csv / run_batch_cleaning - the batch job
* plans.archive_load.run_landing - audit and land requested archive days
* streaming.ingest.start_ingest - stream Kafka records into accepted and rejected tables
  (streaming.routed.start_routed_ingest for the single-pass variant)
* operators.* - the DataFrame steps the jobs are built from
* python -m vesselflow - the same jobs from the command line
"""

__version__ = "0.1.0"
