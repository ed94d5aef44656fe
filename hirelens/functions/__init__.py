"""Column functions: statuses, title keywords, text cleaning, replies and requests."""
