"""Ride-hail pickup and dropoff events, and analyses of the event history."""
