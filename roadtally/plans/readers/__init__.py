"""Consumer group reports: consumed, missed and committed messages, and restart offsets."""
