"""Jobs: functions of ``(spark, tables_dir)`` that read inputs, run operators and write results."""
