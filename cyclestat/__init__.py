"""cyclestat: bike-share trip analytics on Spark."""
