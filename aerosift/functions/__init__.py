"""Column expressions shared by the operators: time buckets, AQI and validation rules."""
