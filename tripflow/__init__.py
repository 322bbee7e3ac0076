"""Taxi-trip analytics on Spark: raw-layer load, cleaning, metrics, fare model, reports.

Subpackages:

- ``tripflow.functions``: column expressions (conversion, calendar features, lookups, rounding)
- ``tripflow.sources``: source records and listings, typed raw layer, load-once ingest
- ``tripflow.operators``: cleaning rules, metrics, sampling, the fare model, reports
- ``tripflow.plans``: layer tables, refresh and training jobs, runnable jobs per dataset
- ``tripflow.streaming``: streams that keep the cleaned layer and hourly metrics current
"""
