SELECT incident_no, updated_at, origin, occurred_at, borough, reason, company, delay_min
FROM all_incidents WHERE incident_no <> ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY incident_no
    ORDER BY updated_at DESC NULLS LAST, origin = 'feed' DESC,
             message_id DESC, file_name DESC, line_no DESC)
