"""Data quality checks for records that the jobs dropped, could not match or may have processed incorrectly."""
