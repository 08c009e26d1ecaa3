"""Market basket analysis, approximate aggregations and models fitted to the order history."""
