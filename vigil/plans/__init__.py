"""End-to-end jobs: each reads the tables it needs from a folder and returns the
result as a DataFrame (sinks and streams live beside them)."""
