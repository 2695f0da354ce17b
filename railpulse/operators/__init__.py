"""Reusable relational operators composed from DataFrame calls: latest record per key, deterministic
top-k, connected components, nearest neighbours on a sphere and seeded stratified sampling."""
