"""Jobs that load the landing, dictionary and curated tables."""
