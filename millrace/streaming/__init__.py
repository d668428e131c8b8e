"""Message streams: subscription, exactly-once landing, per-batch and running word counts."""
