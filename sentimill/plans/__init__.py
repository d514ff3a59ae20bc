"""End-to-end jobs, one function per published table or report, each taking ``(spark, tables_dir)``."""
