"""Freight, transit times, delivery losses and the order backlog."""
