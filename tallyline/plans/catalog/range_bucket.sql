SELECT track_id, track_name, bpm_range FROM ${track_scores_export}
