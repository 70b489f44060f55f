"""Pipeline jobs: publish to a topic, land it as JSON lines, and load it into the event table."""
