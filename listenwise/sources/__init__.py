"""Readers and writers: declared-schema table reads, headerless CSV inputs, ingest with
quarantine, and headed CSV report exports."""
