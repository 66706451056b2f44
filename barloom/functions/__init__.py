"""Column builders. Nothing here starts a job or depends on the session's time zone."""
