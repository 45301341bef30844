"""Jobs: functions of ``(spark, data_dir)`` that read the raw tables of a data
folder, compose the operators and return a result ``DataFrame``."""
