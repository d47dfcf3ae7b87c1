"""Report queries and jobs.

Each public function takes ``(spark, base_dir)`` -- a session and the folder that
holds the market tables as ``<name>.parquet`` -- plus keyword report parameters,
and returns a DataFrame.  Jobs (``*_report``, ``daily_run``) also write their
tables under a folder of the session's work root kept per source folder
(see ``gridlens.session.source_root``).
"""
