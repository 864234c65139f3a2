"""Jobs: functions of (spark, store_dir, ...) returning DataFrames, and in
``sql/`` the DuckDB SQL stating what each job returns."""
