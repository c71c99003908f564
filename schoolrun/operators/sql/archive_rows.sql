SELECT * FROM all_incidents WHERE origin = 'archive'
