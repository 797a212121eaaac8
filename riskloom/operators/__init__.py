"""DataFrame transformations that validate, profile and screen tables."""
