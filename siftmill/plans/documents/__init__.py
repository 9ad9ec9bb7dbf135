"""Jobs that process long documents."""
