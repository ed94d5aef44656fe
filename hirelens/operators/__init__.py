"""DataFrame operators over the recruiting tables."""
