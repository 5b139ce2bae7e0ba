"""Jobs over a folder of tables (``(spark, folder)`` functions), the merge and
backfill runners, and reference SQL stating what many jobs return."""
