"""Readers for the change-log topic, the rule table and the rule change log."""
