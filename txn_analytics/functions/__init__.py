"""Column expressions shared by the operators: exact rounding, text parsing,
CSV field splitting and seeded uniform draws. All are Spark built-ins."""
