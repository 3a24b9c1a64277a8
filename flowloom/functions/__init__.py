"""Column expressions for IP addresses, timestamps, binary data and model features."""
