SELECT * EXCLUDE (origin) FROM reason_ranks WHERE origin = 'feed' AND rank <= 3
