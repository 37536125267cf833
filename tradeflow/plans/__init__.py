"""The named reports and jobs of the dashboard, as functions of DataFrames.

``tradeflow.plans.jobs`` wraps each of them as ``job(spark, folder)`` reading
the tables of one folder.
"""
