"""Structured Streaming jobs: change-feed application and landing-line admission."""
