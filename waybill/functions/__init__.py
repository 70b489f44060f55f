"""Row-wise logic as column expressions, shared by batch and streaming jobs."""
