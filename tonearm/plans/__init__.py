"""Jobs that connect operators to input tables and output locations.

Each job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that write output also take
`out`, the output directory, which defaults to scratch space. If a job's result can be expressed in SQL, the reference
query is stored alongside the job in a file of the same name.
"""
