"""DataFrame -> DataFrame operators over price lines and the feature table."""
