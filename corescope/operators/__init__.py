"""DataFrame-to-DataFrame operators: time series, alarms, sessions, flows,
logs, faults, capacity, features, validation and models."""
