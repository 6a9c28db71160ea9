"""Multi-step jobs that build and refresh a stored warehouse."""
