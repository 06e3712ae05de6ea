"""Column expressions for timestamps, MAC addresses and signal strength."""
