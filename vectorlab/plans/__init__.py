"""End-to-end jobs and reports built from the operators, each a function of
``(spark, folder)`` (plus optional output paths) returning a DataFrame."""
