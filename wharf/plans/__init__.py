"""Jobs: each reads named tables from a folder, runs one piece of data work and returns a DataFrame."""
