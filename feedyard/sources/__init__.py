"""Feed sources: recorded feed tables, recorded wire pages and live OData."""
