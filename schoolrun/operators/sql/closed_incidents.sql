-- Each feed incident once per closed window that it lies in.
SELECT * FROM windowed_incidents JOIN closings USING (window_hours, window_start)
WHERE origin = 'feed'
