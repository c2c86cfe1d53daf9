"""Incremental table updates and change data capture for new deliveries.

A delivery is a batch of rows with the same ``ingestion_timestamp``. All updates are idempotent and restartable.
"""
