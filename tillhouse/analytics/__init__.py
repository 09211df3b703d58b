"""Sales, product, customer and basket reports over the clean order lines."""
