"""Column expressions shared by the operators: text cleaning, value parsing and UTC time."""
