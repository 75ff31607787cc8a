"""Data marts and reports for analysts, built from the current lines, games and players."""
