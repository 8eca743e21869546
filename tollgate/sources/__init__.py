"""Readers of the message feed, the landed poll responses and the exchange list."""
