"""End-to-end jobs over a table folder.

Every job takes the Spark session and a folder that holds the input tables as
``<table>.parquet``, reads them with declared schemas, runs the operators and
returns the result as a DataFrame. Jobs whose result is a durable table also
write it (partitioned by store, or as a committed snapshot) under a fresh run
folder of the shared checkpoint root, and return what they wrote.
"""
