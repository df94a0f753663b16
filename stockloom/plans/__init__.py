"""Resumable multi-step jobs that keep a warehouse directory up to date."""
