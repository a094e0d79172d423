SELECT session_id, 'sess_' || lpad((row_number() OVER (ORDER BY "timestamp", session_id) - 1)::VARCHAR, 7, '0')
       AS new_session_id
FROM clean
