"""Data quality checks for issues that the lenient load silently accepts."""
