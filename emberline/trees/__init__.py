"""Statistics over a register of street trees."""
