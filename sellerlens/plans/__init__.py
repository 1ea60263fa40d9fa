"""Ready-to-run queries taking (spark, data_dir), and the write jobs."""
