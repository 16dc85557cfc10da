"""Parse object-store notifications and derive an object inventory from them."""
