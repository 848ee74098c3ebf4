"""Site-level traffic analytics: load, content, origins and links."""
