"""Graph analytics on the station network. Trips are pre-aggregated by route, and each iteration joins those counts."""
