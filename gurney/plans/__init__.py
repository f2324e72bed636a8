"""Named jobs: each reads the project's tables from a folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``; further parameters have defaults. The SQL
constants beside some jobs state the same result in portable SQL over views
named after the tables, and the test suite checks the two agree.
"""
