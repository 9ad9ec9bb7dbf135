"""Jobs that ingest and validate raw inputs before training."""
