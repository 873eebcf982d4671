"""Column expressions shared by the operators: null handling, parsing, grading rules and UTC time buckets."""
