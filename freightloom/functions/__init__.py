"""Builders for scalar Spark SQL expressions.

Each function takes SQL expressions, usually column names, and returns a SQL expression. They use
only built-in functions, so they run entirely in the JVM and work in both the DataFrame API and SQL.
"""
