"""The music catalogue: CSV exports, standard reports, the update feed and artists."""
