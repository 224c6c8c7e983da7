"""Job plans: compositions of operators that answer one question each."""
