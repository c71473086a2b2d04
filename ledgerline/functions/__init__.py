"""Column expressions shared by the operators: money, calendar keys, text parsing, ids."""
