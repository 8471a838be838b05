"""The analyses and load jobs, each a function of DataFrames."""
