"""Data quality checks for the delivered files, the flight table and the message topic."""
