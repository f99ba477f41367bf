"""Sources and sinks: the message bus, raw syslog relays, provisioning history,
address leases, training exports and the rule tables, plus the table writers."""
