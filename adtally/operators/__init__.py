"""DataFrame transformations that build the campaign master from raw rows."""
