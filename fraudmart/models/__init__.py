"""Machine learning models that complement the rule-based fraud checks."""
