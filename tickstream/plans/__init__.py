"""Ready-to-run jobs. Each takes ``(spark, tables_dir)``: a folder holding the raw
tables ``feed_frames``, ``market_topic`` and ``price_store`` as Parquet; jobs
that keep state write under a fresh folder of ``spark.checkpoint.dir``."""
