"""Product and customer relationship mining: market basket analysis and customer similarity."""
