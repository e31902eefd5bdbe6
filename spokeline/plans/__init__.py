"""The retail jobs composed from functions, operators and sources."""
