"""Jobs: each reads landed tables from a base folder and returns a DataFrame."""
