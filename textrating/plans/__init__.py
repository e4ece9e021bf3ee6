"""Jobs over the review tables: each takes a session and the folder of the tables."""
