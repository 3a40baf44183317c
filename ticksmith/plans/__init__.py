"""Jobs: each reads the stored tables of a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` plus keyword parameters whose defaults
are the deployed settings.
"""
