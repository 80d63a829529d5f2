"""Inputs: landed Parquet tables and file streams (``tables``), raw probe log
files (``logs``) and Kafka topics (``topic``)."""
