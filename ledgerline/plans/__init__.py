"""Jobs composed from the operators: loads, history rebuilds, reports and checks.

Every job function takes ``(spark, root, ...)`` where ``root`` is the folder
holding the input tables, and returns a DataFrame.
"""
