"""Order, revenue, retention and experiment analytics as Spark DataFrame operators.

Every operator is a plain function from DataFrames to a DataFrame, so it composes with
``DataFrame.transform`` and lets Catalyst plan the whole job. Jobs that read and write
files live in :mod:`ordersight.plans`; continuous ingestion lives in
:mod:`ordersight.streaming`.
"""
