"""Jobs over landed tables: each public job takes (spark, base folder) and returns a DataFrame."""
