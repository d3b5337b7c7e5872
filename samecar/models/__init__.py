"""Models learnt from laps and teammate gaps. Like the batch jobs, each takes a session and a table root."""
