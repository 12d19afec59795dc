"""Sales warehouse tables, loads, repairs, checks and reports, built on the operators package."""
