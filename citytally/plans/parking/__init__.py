"""Match parking tickets to street segments by address and compute yearly counts and trends."""
