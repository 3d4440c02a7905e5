"""The store's data warehouse and its load jobs, from staging to the sales fact table."""
