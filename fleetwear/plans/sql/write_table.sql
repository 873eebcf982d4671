SELECT * FROM engine_readings
