"""Jobs: functions that take ``(spark, data_dir)``, read an installation's tables and return a DataFrame.

``data_dir`` holds the tables defined in ``sources.inputs``. A job that writes also takes ``out_dir``, where it
persists its tables and reuses them on the next call. Without it, the job starts from scratch in the shared folder.
"""
