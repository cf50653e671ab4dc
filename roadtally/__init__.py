"""Count, echo, audit and repair streams of roadside sighting messages with PySpark."""
