"""Reports on sales, the catalogue and customers."""
