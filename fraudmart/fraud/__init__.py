"""The four fraud detection rules and the events they generate."""
