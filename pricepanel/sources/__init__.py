"""Readers and writers: stored tables, price CSV files, manifests and the published table."""
