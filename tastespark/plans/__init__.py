"""Jobs: each reads the tables of a data folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir, **params)``.  Jobs that
write files put them in a fresh folder under the session's
``spark.checkpoint.dir`` unless the caller passes ``out_dir``.
"""
