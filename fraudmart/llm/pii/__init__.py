"""PII detection and redaction with a weakly supervised classifier that needs no manual labels."""
