"""Analytics over the claim tables.

Every report takes a session and a source, and returns a DataFrame. The source is either a directory containing a bronze
layer, a silver layer or Parquet extracts, or a mapping from table name to DataFrame.
"""
