"""Table loads defined by stored JSON mappings.

A mapping's expressions are Spark SQL and run with the job's privileges, so store only trusted mappings. Run
variables are treated as data and are always rendered as literals.
"""
