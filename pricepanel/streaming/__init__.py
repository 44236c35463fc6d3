"""Structured Streaming jobs that keep the feature table and its reports current."""
