"""Models trained on web traffic and the track catalogue."""
