"""Jobs: each reads the project tables from a folder and returns its result DataFrame."""
