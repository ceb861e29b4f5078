"""Reports on bike-share trips and dock events: ride times, station traffic and bikes in use."""
