"""Jobs built from the functions and operators.

Each module holds pure ``DataFrame -> DataFrame`` steps and, for each job,
a function of ``(spark, tables_dir)`` that reads the stored tables under
``tables_dir`` and returns the job's result as a DataFrame.
"""
