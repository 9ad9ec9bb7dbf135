"""Jobs that process news articles labelled real or fake."""
