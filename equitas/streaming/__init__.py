"""Incremental maintenance of the stored tables: streaming upserts and refreshes."""
