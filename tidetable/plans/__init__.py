"""Batch jobs over the retail, energy, climate and property tables.

A job is a function ``(spark, data_dir)`` that returns a DataFrame. Jobs that also save tables or
reports take ``output_dir``, which defaults to a new directory in the shared scratch space.
"""
