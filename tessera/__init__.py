"""tessera: relational, wide-column, text and classification jobs on Spark DataFrames.

Every operator takes DataFrames and returns a DataFrame; nothing is collected to the
driver.  ``tessera.plans`` binds the operators to a folder of Parquet tables.
"""

__all__ = ["session"]
