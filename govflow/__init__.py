"""govflow: data-governance metadata pipelines on Spark.

Two families of jobs live here:

* feed distribution: classification (DC) and policy-term-treatment (PTT)
  uploads are classified, validated, conformed, routed to their projects,
  gated for sensitive element ids and delivered through an ordered retry
  queue with audit tables;
* catalog harvest: landed catalog search and detail responses are flattened
  into policy terms, tables and tagged columns, reconciled against what was
  processed downstream, with error, job and watermark bookkeeping.

Every operator is a function from DataFrames to a DataFrame, so that Spark
plans, partitions and optimises the whole job.
"""

__all__ = ["session"]
