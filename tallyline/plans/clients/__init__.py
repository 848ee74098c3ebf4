"""Request analytics by client IP: behaviour, journeys and shareable extracts."""
