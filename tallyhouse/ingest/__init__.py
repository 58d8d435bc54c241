"""Validation of incoming data: source responses, extract attempts, landing records and reloads."""
