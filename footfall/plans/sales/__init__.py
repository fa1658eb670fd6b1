"""Sales analytics: revenue, customer value, abandoned carts and cross-selling."""
