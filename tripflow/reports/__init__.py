"""Reports on ridership, durations, stations, places and the fleet."""
