"""Jobs: each reads the project's tables from a table folder, runs one piece of the
pipeline on Spark and returns its result as a DataFrame.  Every job takes
``(spark, folder)`` plus keyword parameters with defaults."""
