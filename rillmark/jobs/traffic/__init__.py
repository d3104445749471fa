"""Traffic-light sensors: time, session and count windows, and forecasts."""
