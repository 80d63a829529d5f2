"""Runnable batch jobs, one ``(spark, folder)`` function each, over the tables
in ``folder``: log lines (``log_jobs``), decoded messages (``message_jobs``),
topic records (``topic_jobs``) and the totals table (``sink_jobs``)."""
