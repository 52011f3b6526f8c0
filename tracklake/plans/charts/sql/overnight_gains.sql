-- The gains from one calendar day to the next, without recounts.
SELECT track_key, artist_key, run_date, gain FROM daily_play_gains WHERE previous_date = run_date - 1 AND gain >= 0
