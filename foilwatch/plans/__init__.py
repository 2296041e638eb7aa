"""Jobs over a folder of landed tables, one function ``(spark, tables_dir)`` per
job, with reference SQL statements (``*_sql`` modules) stating their results."""
