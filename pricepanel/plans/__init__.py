"""Multi-step plans: the end-to-end analysis run and incremental maintenance of the published table."""
