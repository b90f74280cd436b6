"""Operators for preparing language-model training text.

Each module holds one operator: functions on DataFrames or columns with their
own general interface, plus a thin job `(spark, data_dir) -> DataFrame` that
applies it to a whole table of a data folder.
"""
