SELECT * EXCLUDE (origin) FROM borough_averages WHERE origin = 'feed'
