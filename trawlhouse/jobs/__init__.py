"""Jobs that build and maintain a stored survey database."""
