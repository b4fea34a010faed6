"""Column expressions for titles, timestamps, units, pace zones and string casts."""
