"""Reading the event export and storing/publishing tables."""
