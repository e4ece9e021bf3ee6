"""Reading the review tables and writing the reports."""
