"""DataFrame operators of the pricing and sales jobs."""
