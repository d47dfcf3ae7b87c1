"""DataFrame -> DataFrame operators.  None of them collects data or reads the clock."""
