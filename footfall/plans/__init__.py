"""E-commerce analyses, each implemented as a function from DataFrames to a DataFrame.

Plans are independent of storage paths. Jobs and queries supply their input from tables, raw files or micro-batches.
"""
