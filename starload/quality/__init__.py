"""Data quality checks for records that a load would silently drop, duplicate or leave stale."""
