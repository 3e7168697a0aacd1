-- Record-contract check of each parsed audit event. Needs the view checked_events.
SELECT path, event_id, trace_id, errors, is_valid FROM checked_events
