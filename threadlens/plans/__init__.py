"""Named jobs.  Each takes ``(spark, root)``, ``root`` being a folder of
Parquet tables (``landed_posts``, ``history_posts``, ``listing_pages``,
``feed_sources``, ``issue_keywords``, ``model_names``), and returns a
DataFrame.  Jobs that publish layers also write them under the session's
shared folder (see ``threadlens.session.job_dir``)."""
