"""Job entry points. Each reads warehouse tables, composes operators and returns a DataFrame.

All jobs share the signature `job(spark, data_dir, store_dir=None, *, options)`. `data_dir` holds
the initial tables and `store_dir` holds everything that jobs have published since. A job that
modifies the warehouse does so in a single commit. Without `store_dir` it is a dry run: the job
runs in full but writes to a scratch directory.
"""
