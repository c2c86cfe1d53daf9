"""The warehouse's bronze, silver and gold layers, and the refresh pipeline that builds them."""
