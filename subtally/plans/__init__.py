"""Business logic as DataFrame transformations that publish no output."""
