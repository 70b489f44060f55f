"""Batch reports on pipeline health and shipments.

Each report is a function that takes DataFrames and returns a DataFrame. Each module ends with
entry points that take ``(spark, data_dir)`` and run the reports on an exported dataset.
"""
