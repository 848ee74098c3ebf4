"""Raw access-log lines: parsing, standard reports, loading and delivery monitoring."""
