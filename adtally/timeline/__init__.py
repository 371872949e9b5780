"""Time series analyses of campaigns at daily, weekly and monthly granularity."""
