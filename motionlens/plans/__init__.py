"""End-to-end jobs.  Each takes a session and the folder holding the tables
(``acceleration``, ``labelled_acceleration``, ``recording_windows``,
``activity_results``, ``activity_types``, ``csv_lines``), reads what it needs
with declared schemas and returns its result as a lazy DataFrame."""
