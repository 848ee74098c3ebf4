SELECT track_id, track_name, club_score FROM ${track_scores_export}
