"""DataFrame operators: normalisation, categories, warehouse, views and reports."""
