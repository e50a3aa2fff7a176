"""Named jobs: functions of (spark, tables_dir) that read stored tables and return a DataFrame."""
