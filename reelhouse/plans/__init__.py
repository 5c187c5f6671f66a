"""The movie warehouse: bronze, silver and gold layers and the reports over them."""
