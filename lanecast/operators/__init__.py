"""DataFrame transformations that are independent of input paths and specific models."""
