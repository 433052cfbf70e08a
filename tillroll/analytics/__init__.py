"""Analytics queries over the data model or a raw export."""
