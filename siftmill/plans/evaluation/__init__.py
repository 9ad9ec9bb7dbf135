"""Jobs that evaluate logged predictions and training trials."""
