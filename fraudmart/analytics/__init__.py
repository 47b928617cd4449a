"""Analytics for investigators and rule owners: cases, backtests, networks and estimates."""
