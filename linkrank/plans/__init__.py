"""End-to-end jobs and reports, composed from the sources and operators.

Most take ``(spark, data_dir)``, where ``data_dir`` holds the tables of one crawl (see
``linkrank.sources.tables``). Jobs that write data also take ``output``, which defaults to a new
directory under ``spark.checkpoint.dir``.

Each ``x_sql`` module expresses the results of module ``x`` in DuckDB SQL, as an independent check.
"""
